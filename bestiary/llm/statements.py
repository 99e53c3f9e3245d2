"""Reference DuckDB SQL for the expected output of some jobs in ``queries``. Used only by tests."""

_LOWER_CASE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_WHITESPACE_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')".format
_ALPHANUMERIC_WORDS = rf"regexp_extract_all(coalesce({_LOWER_CASE('text')}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _ngrams_sql(table: str, width: str) -> str:
    """Build SQL that selects the ``start`` and ``phrase`` of every n-gram of ``width`` words per ``row_no``."""
    phrases = (
        "list_transform(starts, lambda i: array_to_string(words[i:i + width - 1], ' '))"
    )
    return f"""SELECT row_no, width, unnest(starts) AS start, unnest({phrases}) AS phrase
    FROM (SELECT *, {width} AS width, range(1, len(words) - width + 2) AS starts FROM {table} WHERE len(words) > 0)"""


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id AS row_no, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
item_windows AS ({_ngrams_sql("items", "least(13, len(words))")}),
doc_windows AS ({_ngrams_sql("docs, (SELECT DISTINCT width AS wanted FROM item_windows)", "wanted")}),
hits AS (
    SELECT doc.row_no, item.row_no::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM doc_windows AS doc JOIN item_windows AS item USING (phrase)
),
totals AS (
    SELECT row_no, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item))) AS items FROM hits GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (row_no)
"""

URL_VERDICTS_SQL = f"""
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
urls AS (
    SELECT
        row_number() OVER () AS row_no,
        page_id,
        {_LOWER_CASE("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WHITESPACE_WORDS(_LOWER_CASE("text"))} AS words FROM documents
),
shingles AS (SELECT DISTINCT row_no, phrase FROM ({_ngrams_sql("docs", "least(5, len(words))")})),
sizes AS (SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no),
shared AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS size FROM shingles a JOIN shingles b USING (phrase)
    GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared.size >= 75 * (a.size + b.size - shared.size)
),
reached (row_no, doc_id) AS (
    SELECT row_no, doc_id FROM docs UNION SELECT other, doc_id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs LEFT JOIN sizes USING (row_no)
JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""

REPEATED_PASSAGES_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WHITESPACE_WORDS("text")} AS words FROM documents
),
repeated AS (FROM ({_ngrams_sql("docs", "35")}) QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
removed AS (SELECT DISTINCT row_no, unnest(range(start, start + width)) AS place FROM repeated),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN removed USING (row_no, place)
    GROUP BY row_no
)
SELECT
    doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_no)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT query.row_no, query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""
