-- Departments of one year that hired more than the mean of all that hired.
SELECT d.id, d.department, count(*) AS hire_count
FROM departments d JOIN hired_employees h ON h.department_id = d.id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY d.id, d.department
QUALIFY count(*) > avg(count(*)) OVER ()
ORDER BY hire_count DESC
