-- Stored hires in which the newest valid upload of an id has replaced its earlier records.
WITH ${upload_checked},
newest AS (
    SELECT int_values[1] AS id, "values"[2] AS name, "values"[3] AS hire_datetime,
           int_values[4] AS department_id, int_values[5] AS job_id
    FROM checked WHERE class = 'valid' AND table_name = 'hired_employees'
    QUALIFY row_number() OVER (PARTITION BY int_values[1] ORDER BY received_at DESC, upload_id DESC, line_no DESC) = 1
)
SELECT * FROM newest
UNION ALL
(SELECT DISTINCT * FROM hired_employees WHERE id IS NULL OR id NOT IN (SELECT id FROM newest))
