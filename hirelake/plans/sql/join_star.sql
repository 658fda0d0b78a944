-- Every hire joined to its job and department rows by id.
SELECT h.id, h.hire_datetime, h.department_id, d.department, h.job_id, j.job
FROM hired_employees h
JOIN jobs j ON h.job_id = j.id
JOIN departments d ON h.department_id = d.id
