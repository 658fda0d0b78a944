-- One table's landing records for a range of days.
WITH ${landing_checked}
SELECT day, line_key, text AS line FROM csv_lines
WHERE table_name = '${table}' AND day BETWEEN DATE '${start}' AND DATE '${end}'
