-- Records with a value in every column of their table.
WITH ${upload_checked}
SELECT upload_id, line_no, ordinal FROM ints WHERE NOT has_missing
