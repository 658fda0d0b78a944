-- The first-month quarter report of every four-digit year.
SELECT substr(h.hire_datetime, 1, 4) AS year, d.department, j.job,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '01') AS Q1,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '04') AS Q2,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '07') AS Q3,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '10') AS Q4
FROM hired_employees h JOIN jobs j ON j.id = h.job_id JOIN departments d ON d.id = h.department_id
WHERE regexp_full_match(substr(h.hire_datetime, 1, 4), '[0-9]{4}')
GROUP BY ALL
