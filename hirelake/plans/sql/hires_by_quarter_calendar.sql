-- Hires of one year per department and job, counted in calendar quarters.
SELECT d.department, j.job,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) IN ('01', '02', '03')) AS Q1,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) IN ('04', '05', '06')) AS Q2,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) IN ('07', '08', '09')) AS Q3,
       count(*) FILTER (substr(h.hire_datetime, 6, 2) IN ('10', '11', '12')) AS Q4
FROM hired_employees h JOIN jobs j ON j.id = h.job_id JOIN departments d ON d.id = h.department_id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY ALL
