-- Records with missing-value markers as nulls, padded to the table's width.
WITH ${upload_checked}
SELECT upload_id, line_no, "values" FROM normalized
