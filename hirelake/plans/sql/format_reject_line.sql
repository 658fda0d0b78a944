-- The reject-log line of every incomplete record.
WITH ${upload_checked}
SELECT upload_id, ordinal,
       'Row ' || ordinal || ': ' || CAST(CASE table_name
           WHEN 'hired_employees' THEN json_object('id', "values"[1], 'name', "values"[2],
                'hire_datetime', "values"[3], 'department_id', "values"[4], 'job_id', "values"[5])
           WHEN 'departments' THEN json_object('id', "values"[1], 'department', "values"[2])
           ELSE json_object('id', "values"[1], 'job', "values"[2]) END AS VARCHAR) AS line
FROM checked WHERE class = 'incomplete'
