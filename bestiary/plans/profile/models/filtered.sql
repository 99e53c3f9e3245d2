-- The creatures of the published generation.
SELECT * FROM ${renamed} WHERE gen = ${generation}
