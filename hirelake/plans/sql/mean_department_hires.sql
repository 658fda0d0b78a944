-- Mean number of hires of the departments that hired in one year: all joined hires over all such departments.
SELECT count(*) / nullif(count(DISTINCT (d.id, d.department)), 0) AS avg_hire_count
FROM departments d JOIN hired_employees h ON h.department_id = d.id
WHERE starts_with(h.hire_datetime, '${year}')
