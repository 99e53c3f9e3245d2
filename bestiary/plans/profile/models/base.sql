-- The declared columns of the base source.
SELECT ${raw_base_columns} FROM ${raw_base}
