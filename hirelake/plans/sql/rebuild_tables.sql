-- The stored hires after the last load: the newest loadable landing day, and the uploads inserted since.
WITH ${upload_checked},
${landing_checked},
newest AS (SELECT max(day) AS day FROM day_check WHERE loadable AND table_name = 'hired_employees'),
hires AS (
    SELECT *, bool_or(class = 'invalid') OVER (PARTITION BY upload_id) AS refused
    FROM checked WHERE table_name = 'hired_employees'
)
SELECT id, name, hire_datetime, department_id, job_id FROM typed_hires WHERE day = (SELECT day FROM newest)
UNION ALL
SELECT int_values[1], "values"[2], "values"[3], int_values[4], int_values[5]
FROM hires, newest
WHERE class = 'valid' AND NOT refused AND (day IS NULL OR received_at >= day + INTERVAL 1 DAY)
