-- The hires table after replacing it with one loadable landing day's file.
WITH ${landing_checked}
SELECT id, name, hire_datetime, department_id, job_id FROM typed_hires WHERE day = DATE '${day}'
