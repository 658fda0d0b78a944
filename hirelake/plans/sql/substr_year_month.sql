-- Year and month text of every stored hire time.
SELECT id, hire_datetime, substr(hire_datetime, 1, 4) AS year_text,
       substr(hire_datetime, 6, 2) AS month_text
FROM hired_employees
