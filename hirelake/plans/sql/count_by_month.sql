-- Joined hires of one year per job, department and month text.
SELECT j.job, d.department, substr(h.hire_datetime, 6, 2) AS month, count(*) AS hire_count
FROM hired_employees h
JOIN jobs j ON h.job_id = j.id
JOIN departments d ON h.department_id = d.id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY j.job, d.department, month
