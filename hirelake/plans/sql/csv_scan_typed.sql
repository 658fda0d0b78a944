-- The typed hires of one loadable landing day (its schema lists the five
-- stored columns with INTEGER ids).
WITH ${landing_checked}
SELECT id, name, hire_datetime, department_id, job_id FROM typed_hires WHERE day = DATE '${day}'
