-- The stored hires followed by every valid uploaded hire record.
WITH ${upload_checked}
SELECT * FROM hired_employees
UNION ALL
SELECT int_values[1], "values"[2], "values"[3], int_values[4], int_values[5]
FROM checked WHERE class = 'valid' AND table_name = 'hired_employees'
