-- The departments above one year's mean as JSON records, largest first.
SELECT row_number() OVER (ORDER BY hire_count DESC, id, department COLLATE "binary" NULLS FIRST) AS pos,
       json_object('id', id, 'department', department, 'hire_count', hire_count)::VARCHAR AS record
FROM (
    SELECT d.id, d.department, count(*) AS hire_count
    FROM departments d JOIN hired_employees h ON h.department_id = d.id
    WHERE starts_with(h.hire_datetime, '${year}')
    GROUP BY d.id, d.department
    QUALIFY count(*) > avg(count(*)) OVER ()
)
