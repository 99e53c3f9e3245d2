SELECT
    table_name,
    row_count,
    string_agg(column_name, ',' ORDER BY ordinal_position) AS column_list,
    'team:data' AS owner_team,
    'catalogue' AS domain_tag,
    'false' AS pii_tag,
    description
FROM (
    VALUES
        ('raw_base', (SELECT count(*) FROM raw_base), 'Name, size, generation and rarity of each creature.'),
        ('raw_battle', (SELECT count(*) FROM raw_battle), 'Types, abilities, stats and weaknesses of each creature.'),
        ('raw_repro', (SELECT count(*) FROM raw_repro), 'Capture rate, gender ratio and egg figures of each creature.')
) AS sources(table_name, row_count, description)
JOIN information_schema.columns USING (table_name)
GROUP BY ALL
