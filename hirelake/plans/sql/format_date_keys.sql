-- The three date keys of every upload's arrival time, in UTC.
WITH t AS (SELECT upload_id, timezone('UTC', received_at) AS ts FROM upload_files)
SELECT upload_id,
       'year=' || year(ts) || '/mount=' || month(ts) || '/day=' || day(ts) AS landing_key,
       strftime(ts, '%Y%m%d') AS backup_folder,
       strftime(ts, '%Y-%m-%d_%H-%M-%S') AS log_stamp
FROM t
