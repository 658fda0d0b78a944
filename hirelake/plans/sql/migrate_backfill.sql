-- Newest loadable day per table within a range, and its record count.
WITH ${landing_checked},
t(table_name) AS (VALUES ('hired_employees'), ('departments'), ('jobs')),
newest AS (
    SELECT table_name, max(day) AS day FROM day_check
    WHERE loadable AND day BETWEEN DATE '${start}' AND DATE '${end}' GROUP BY table_name
)
SELECT t.table_name, n.day, c.records AS rows_loaded
FROM t LEFT JOIN newest n ON n.table_name = t.table_name
LEFT JOIN day_check c ON c.table_name = n.table_name AND c.day = n.day
