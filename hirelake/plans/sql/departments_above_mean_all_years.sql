-- Departments above the mean of their year, for every four-digit year.
SELECT substr(h.hire_datetime, 1, 4) AS year, d.id, d.department, count(*) AS hire_count
FROM departments d JOIN hired_employees h ON h.department_id = d.id
WHERE regexp_full_match(substr(h.hire_datetime, 1, 4), '[0-9]{4}')
GROUP BY year, d.id, d.department
QUALIFY count(*) > avg(count(*)) OVER (PARTITION BY substr(h.hire_datetime, 1, 4))
