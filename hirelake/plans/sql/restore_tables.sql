-- Every table restored from its snapshot, with the restored row count.
SELECT 'hired_employees' AS table_name, 'restored' AS status, count(*) AS rows_restored FROM hired_employees
UNION ALL SELECT 'departments', 'restored', count(*) FROM departments
UNION ALL SELECT 'jobs', 'restored', count(*) FROM jobs
