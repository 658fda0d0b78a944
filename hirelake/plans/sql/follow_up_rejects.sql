-- Uploaded hires that were not inserted, and the first later upload that inserted their employee.
WITH ${upload_checked},
hires AS (
    SELECT *, bool_or(class = 'invalid') OVER (PARTITION BY upload_id) AS refused
    FROM checked WHERE table_name = 'hired_employees'
),
left_out AS (
    SELECT upload_id, line_no, received_at, int_values[1] AS employee_id,
           CASE WHEN class = 'valid' THEN 'file_refused' ELSE class END AS reason
    FROM hires WHERE refused OR class <> 'valid'
),
delivered AS (
    SELECT DISTINCT upload_id, received_at, int_values[1] AS employee_id FROM hires WHERE class = 'valid' AND NOT refused
)
SELECT l.upload_id, l.line_no, l.employee_id, l.reason,
       arg_min(d.upload_id, (d.received_at, d.upload_id)) AS resolved_by
FROM left_out l LEFT JOIN delivered d
  ON d.employee_id = l.employee_id AND (d.received_at, d.upload_id) > (l.received_at, l.upload_id)
GROUP BY l.upload_id, l.line_no, l.employee_id, l.reason
