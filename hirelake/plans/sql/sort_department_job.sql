-- The first-month quarter report of one year with each row's position.
SELECT row_number() OVER (ORDER BY d.department COLLATE "binary" NULLS FIRST, j.job COLLATE "binary" NULLS FIRST) AS pos,
       d.department, j.job,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '01') AS Q1,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '04') AS Q2,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '07') AS Q3,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '10') AS Q4
FROM hired_employees h JOIN jobs j ON j.id = h.job_id JOIN departments d ON d.id = h.department_id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY d.department, j.job
