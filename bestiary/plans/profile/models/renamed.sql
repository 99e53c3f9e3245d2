-- The joined rows under plain lower-case column names.
SELECT ${plain_columns} FROM ${joined}
