-- Every record classed valid, incomplete or invalid, failing columns named.
WITH ${upload_checked}
SELECT upload_id, line_no, table_name, class, bad_columns FROM checked
