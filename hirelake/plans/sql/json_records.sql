-- The first-month quarter report of one year as JSON records in report order.
SELECT row_number() OVER (ORDER BY d.department COLLATE "binary" NULLS FIRST, j.job COLLATE "binary" NULLS FIRST) AS pos,
       json_object(
           'department', d.department, 'job', j.job,
           'Q1', count(*) FILTER (substr(h.hire_datetime, 6, 2) = '01'), 'Q2', count(*) FILTER (substr(h.hire_datetime, 6, 2) = '04'),
           'Q3', count(*) FILTER (substr(h.hire_datetime, 6, 2) = '07'), 'Q4', count(*) FILTER (substr(h.hire_datetime, 6, 2) = '10')
       )::VARCHAR AS record
FROM hired_employees h JOIN jobs j ON j.id = h.job_id JOIN departments d ON d.id = h.department_id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY d.department, j.job
