-- Records of every routable upload as text fields.
WITH ${upload_checked}
SELECT upload_id, line_no, table_name, ordinal, n_fields, fields FROM widths
