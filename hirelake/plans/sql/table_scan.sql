-- Every stored row of the table, unchanged.
SELECT * FROM ${table}
