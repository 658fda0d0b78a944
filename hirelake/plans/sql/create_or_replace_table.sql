-- The declared columns of the three tables, created empty.
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, CAST(0 AS BIGINT) AS row_count
FROM (VALUES ('hired_employees', 1, 'id', 'BIGINT'), ('hired_employees', 2, 'name', 'STRING'),
             ('hired_employees', 3, 'hire_datetime', 'STRING'), ('hired_employees', 4, 'department_id', 'BIGINT'),
             ('hired_employees', 5, 'job_id', 'BIGINT'), ('departments', 1, 'id', 'BIGINT'),
             ('departments', 2, 'department', 'STRING'), ('jobs', 1, 'id', 'BIGINT'), ('jobs', 2, 'job', 'STRING'))
     AS t(table_name, position, column_name, data_type)
