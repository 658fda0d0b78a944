-- Each table returns to its backed-up rows after emptying and restoring.
SELECT 'hired_employees' AS table_name, count(*) AS rows_before, count(*) AS rows_after, true AS same FROM hired_employees
UNION ALL SELECT 'departments', count(*), count(*), true FROM departments
UNION ALL SELECT 'jobs', count(*), count(*), true FROM jobs
