-- Above-mean departments of one year over tables backfilled from the landing zone.
WITH ${landing_checked},
newest AS (
    SELECT table_name, max(day) AS day FROM day_check
    WHERE loadable AND day BETWEEN DATE '${start}' AND DATE '${end}' GROUP BY table_name
),
hires AS (
    SELECT id, name, hire_datetime, department_id, job_id FROM typed_hires
    WHERE day = (SELECT day FROM newest WHERE table_name = 'hired_employees')
    UNION ALL
    SELECT * FROM hired_employees WHERE NOT EXISTS (SELECT 1 FROM newest WHERE table_name = 'hired_employees')
),
depts AS (
    SELECT id, department FROM typed_departments
    WHERE day = (SELECT day FROM newest WHERE table_name = 'departments')
    UNION ALL
    SELECT * FROM departments WHERE NOT EXISTS (SELECT 1 FROM newest WHERE table_name = 'departments')
)
SELECT d.id, d.department, count(*) AS hire_count
FROM depts d JOIN hires h ON h.department_id = d.id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY d.id, d.department
QUALIFY count(*) > avg(count(*)) OVER ()
