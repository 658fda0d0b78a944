-- The first-month quarter report of one year after loading every upload.
WITH ${upload_checked},
refused AS (SELECT DISTINCT upload_id FROM checked WHERE class = 'invalid'),
inserted AS (SELECT * FROM checked WHERE class = 'valid' AND upload_id NOT IN (SELECT upload_id FROM refused)),
hires AS (
    SELECT id, hire_datetime, department_id, job_id FROM hired_employees
    UNION ALL
    SELECT int_values[1], "values"[3], int_values[4], int_values[5] FROM inserted WHERE table_name = 'hired_employees'
),
depts AS (
    SELECT id, department FROM departments
    UNION ALL
    SELECT int_values[1], "values"[2] FROM inserted WHERE table_name = 'departments'
),
job_rows AS (
    SELECT id, job FROM jobs
    UNION ALL
    SELECT int_values[1], "values"[2] FROM inserted WHERE table_name = 'jobs'
)
SELECT d.department, j.job,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '01') AS Q1,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '04') AS Q2,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '07') AS Q3,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '10') AS Q4
FROM hires h JOIN job_rows j ON j.id = h.job_id JOIN depts d ON d.id = h.department_id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY ALL
