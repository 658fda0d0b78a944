-- Outcome per table of replacing the tables from one landing day.
WITH ${landing_checked},
t(table_name) AS (VALUES ('hired_employees'), ('departments'), ('jobs'))
SELECT t.table_name, CASE WHEN c.loadable THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN c.loadable THEN c.records END AS rows_loaded
FROM t LEFT JOIN day_check c ON c.table_name = t.table_name AND c.day = DATE '${migration_day}'
