-- 0-based record numbers of every upload, blank lines skipped.
WITH ${upload_checked}
SELECT upload_id, line_no, ordinal FROM kept
