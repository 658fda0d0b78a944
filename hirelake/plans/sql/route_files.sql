-- The table each uploaded file loads, or why it is refused.
WITH ${upload_checked}
SELECT upload_id, file_name, CASE WHEN status = 'ok' THEN stem END AS table_name, status FROM routed
