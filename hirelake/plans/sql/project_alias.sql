-- The stored hires without the unused name column.
SELECT id, hire_datetime, department_id, job_id FROM hired_employees
