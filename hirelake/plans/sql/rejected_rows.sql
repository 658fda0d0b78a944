-- Records missing a value in a column of their table.
WITH ${upload_checked}
SELECT upload_id, line_no, ordinal, "values" FROM ints WHERE has_missing
