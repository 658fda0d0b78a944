-- Stored hires whose time text starts with the year.
SELECT * FROM hired_employees WHERE starts_with(hire_datetime, '${year}')
