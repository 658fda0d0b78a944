-- Joined hires of one year per department id and name.
SELECT d.id AS department_id, d.department, count(*) AS hire_count
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY d.id, d.department
