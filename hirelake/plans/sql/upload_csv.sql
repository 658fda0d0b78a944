-- Status and record counts of every upload, the default all-or-nothing insert.
WITH ${upload_checked},
counts AS (
    SELECT upload_id, count(*) AS rows_read,
           count(*) FILTER (WHERE class = 'incomplete') AS rows_incomplete,
           count(*) FILTER (WHERE class = 'invalid') AS rows_invalid,
           count(*) FILTER (WHERE class = 'valid') AS rows_valid
    FROM checked GROUP BY upload_id
)
SELECT r.upload_id, r.file_name, CASE WHEN r.status = 'ok' THEN r.stem END AS table_name, r.status,
       CASE WHEN r.status = 'ok' THEN CAST(coalesce(c.rows_read, 0) AS BIGINT) END AS rows_read,
       CASE WHEN r.status = 'ok' THEN CAST(coalesce(c.rows_incomplete, 0) AS BIGINT) END AS rows_incomplete,
       CASE WHEN r.status = 'ok' THEN CAST(coalesce(c.rows_invalid, 0) AS BIGINT) END AS rows_invalid,
       CASE WHEN r.status = 'ok' THEN CAST(CASE WHEN coalesce(c.rows_invalid, 0) > 0 THEN 0
                                               ELSE coalesce(c.rows_valid, 0) END AS BIGINT) END AS rows_inserted
FROM routed r LEFT JOIN counts c ON r.upload_id = c.upload_id
