-- Uploads whose lines repeat those of an earlier upload of the same table, with the earliest such one.
WITH ${upload_checked},
contents AS (
    SELECT r.upload_id, r.stem AS table_name, r.received_at, count(*) AS lines,
           list(l.line ORDER BY l.line_no) AS content
    FROM routed r JOIN upload_lines l ON l.upload_id = r.upload_id
    WHERE r.status = 'ok' GROUP BY ALL
),
firsts AS (
    SELECT upload_id, table_name, lines,
           first_value(upload_id) OVER (PARTITION BY table_name, content ORDER BY received_at, upload_id) AS first_upload_id
    FROM contents
)
SELECT upload_id, table_name, first_upload_id, lines FROM firsts WHERE upload_id <> first_upload_id
