-- Hire records with each unbroken run of loadable landing days that holds them.
WITH ${landing_checked},
days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number FROM day_check
    WHERE loadable AND table_name = 'hired_employees'
),
held AS (
    SELECT DISTINCT h.*, d.number FROM typed_hires h JOIN days d ON d.day = h.day
),
numbered AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY id, name, hire_datetime, department_id, job_id ORDER BY number) AS run
    FROM held
)
SELECT id, name, hire_datetime, department_id, job_id, min(day) AS first_day, max(day) AS last_day,
       max(day) = (SELECT max(day) FROM days) AS is_current
FROM numbered GROUP BY id, name, hire_datetime, department_id, job_id, run
