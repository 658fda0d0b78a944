-- Department counts of one year above the mean, each beside that mean.
SELECT d.id AS department_id, d.department, count(*) AS hire_count, avg(count(*)) OVER () AS avg_hire_count
FROM departments d JOIN hired_employees h ON h.department_id = d.id
WHERE starts_with(h.hire_datetime, '${year}')
GROUP BY d.id, d.department
QUALIFY count(*) > avg(count(*)) OVER ()
