-- Each monthly count of one year in the first-month quarter it feeds, 0 in the others.
SELECT j.job, d.department, substr(h.hire_datetime, 6, 2) AS month,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '01') AS q1,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '04') AS q2,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '07') AS q3,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) = '10') AS q4
FROM hired_employees h JOIN jobs j ON j.id = h.job_id JOIN departments d ON d.id = h.department_id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY ALL
