-- Hires of one year per department and job, counted in the first month of each quarter.
SELECT d.department, j.job,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '01') AS Q1,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '04') AS Q2,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '07') AS Q3,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '10') AS Q4
FROM hired_employees h JOIN jobs j ON j.id = h.job_id JOIN departments d ON d.id = h.department_id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY ALL
ORDER BY d.department NULLS FIRST, j.job NULLS FIRST
