files AS (
    SELECT upload_id, file_name, received_at,
           regexp_extract(file_name, '(?s)^\.*[^.].*(\.[^.]*)$', 1) AS extension
    FROM upload_files
),
routed AS (
    SELECT *, substr(file_name, 1, length(file_name) - length(extension)) AS stem,
           CASE WHEN substr(file_name, 1, length(file_name) - length(extension))
                     NOT IN ('hired_employees', 'departments', 'jobs') THEN 'invalid_name'
                WHEN extension <> '.csv' THEN 'unsupported_format'
                ELSE 'ok' END AS status
    FROM files
),
texts AS (
    SELECT upload_id, line_no, regexp_replace(line, '\r$', '') AS text FROM upload_lines
),
kept AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1 AS BIGINT) AS ordinal
    FROM texts WHERE NOT regexp_full_match(text, ' *')
),
parsed AS (
    SELECT k.upload_id, k.line_no, k.ordinal, r.stem AS table_name, r.file_name, r.received_at,
           list_transform(regexp_extract_all(',' || k.text, ',((?:"[^"]*"|[^,"]+|")*)', 1),
               lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                         THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
    FROM kept k JOIN routed r ON k.upload_id = r.upload_id AND r.status = 'ok'
),
widths AS (
    SELECT *, CAST(len(fields) AS INTEGER) AS n_fields,
           CASE table_name WHEN 'hired_employees' THEN 5 ELSE 2 END AS k,
           CASE table_name WHEN 'hired_employees' THEN ['id', 'name', 'hire_datetime', 'department_id', 'job_id']
                           WHEN 'departments' THEN ['id', 'department'] ELSE ['id', 'job'] END AS names
    FROM parsed
),
normalized AS (
    SELECT *,
           list_transform(range(greatest(n_fields, k)),
               lambda i: CASE WHEN i < n_fields AND NOT list_contains(
                              ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                               '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                               'nan', 'null'], fields[i + 1])
                         THEN fields[i + 1] END) AS "values"
    FROM widths
),
ints AS (
    SELECT *,
           list_transform("values", lambda v: CASE
               WHEN regexp_full_match(regexp_replace(trim(v, ' '), '\.0*$', ''), '[+-]?[0-9]+')
               THEN TRY_CAST(regexp_replace(trim(v, ' '), '\.0*$', '') AS BIGINT) END) AS int_values,
           len(list_filter("values"[1:k], lambda x: x IS NULL)) > 0 AS has_missing
    FROM normalized
),
flagged AS (
    SELECT *,
           list_filter(list_transform(range(k),
               lambda i: CASE WHEN names[i + 1] IN ('id', 'department_id', 'job_id')
                              AND int_values[i + 1] IS NULL THEN names[i + 1] END),
               lambda x: x IS NOT NULL) AS failing
    FROM ints
),
checked AS (
    SELECT *,
           CASE WHEN n_fields > k THEN 'invalid'
                WHEN has_missing THEN 'incomplete'
                WHEN len(failing) > 0 THEN 'invalid'
                ELSE 'valid' END AS class,
           CASE WHEN n_fields <= k AND NOT has_missing THEN failing ELSE []::VARCHAR[] END AS bad_columns
    FROM flagged
)
