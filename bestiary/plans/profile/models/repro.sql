-- The declared columns of the reproduction source.
SELECT ${raw_repro_columns} FROM ${raw_repro}
