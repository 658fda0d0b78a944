-- Every hire joined to its department rows by id.
SELECT h.id, h.hire_datetime, h.department_id, d.department
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
