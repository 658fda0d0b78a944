schema_files AS (
    SELECT path, body,
           regexp_extract(path, '^year=([0-9]+)/mount=([0-9]+)/day=([0-9]+)/([^/]+)/([^/]+)\.(csv|json)$',
                          ['y', 'm', 'd', 'folder', 'stem', 'kind']) AS p
    FROM landing_schemas
),
schema_elems AS (
    SELECT CAST(try_strptime(p.y || '-' || p.m || '-' || p.d, '%Y-%m-%d') AS DATE) AS day,
           p.folder AS table_name, p.folder = p.stem AND p.folder <> '' AND p.kind = 'json' AS layout_ok,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_extract(body, '$[*]') AS JSON[]) END AS elems
    FROM schema_files
),
schemas_parsed AS (
    SELECT day, table_name,
           coalesce(len(elems) > 0 AND list_bool_and(list_transform(elems, lambda e:
               coalesce(json_type(e) = 'OBJECT'
                   AND json_type(e, '$.name') = 'VARCHAR'
                   AND json_type(e, '$.type') = 'VARCHAR'
                   AND json_extract_string(e, '$.type') IN ('INTEGER', 'STRING')
                   AND (json_type(e, '$.mode') IS NULL
                        OR (json_type(e, '$.mode') = 'VARCHAR'
                            AND json_extract_string(e, '$.mode') IN ('REQUIRED', 'NULLABLE'))), false))), false) AS schema_ok,
           elems
    FROM schema_elems WHERE layout_ok AND day IS NOT NULL
),
schemas AS (
    SELECT day, table_name, schema_ok,
           CASE WHEN schema_ok THEN list_transform(elems, lambda e: {
               'name': json_extract_string(e, '$.name'),
               'type': json_extract_string(e, '$.type'),
               'mode': coalesce(json_extract_string(e, '$.mode'), 'NULLABLE')}) END AS fields
    FROM schemas_parsed
),
csv_files AS (
    SELECT path, line_key, regexp_replace(line, '\r$', '') AS text,
           regexp_extract(path, '^year=([0-9]+)/mount=([0-9]+)/day=([0-9]+)/([^/]+)/([^/]+)\.(csv|json)$',
                          ['y', 'm', 'd', 'folder', 'stem', 'kind']) AS p
    FROM landing_lines
),
csv_lines AS (
    SELECT CAST(try_strptime(p.y || '-' || p.m || '-' || p.d, '%Y-%m-%d') AS DATE) AS day,
           p.folder AS table_name, path, line_key, text,
           list_transform(regexp_extract_all(',' || text, ',((?:"[^"]*"|[^,"]+|")*)', 1),
               lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                              THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
    FROM csv_files
    WHERE p.folder = p.stem AND p.folder <> '' AND p.kind = 'csv'
),
line_checks AS (
    SELECT l.*, s.schema_ok, s.fields AS schema_fields,
           l.text <> '' AND coalesce(s.schema_ok, false) AND (
               len(l.fields) <> len(s.fields)
               OR list_bool_or(list_transform(range(len(s.fields)), lambda i:
                      (s.fields[i + 1].mode = 'REQUIRED' AND l.fields[i + 1] = '')
                      OR (s.fields[i + 1].type = 'INTEGER' AND l.fields[i + 1] <> ''
                          AND NOT coalesce(regexp_full_match(l.fields[i + 1], '[+-]?[0-9]+')
                                           AND TRY_CAST(l.fields[i + 1] AS BIGINT) IS NOT NULL, false))))) AS bad
    FROM csv_lines l LEFT JOIN schemas s ON l.day = s.day AND l.table_name = s.table_name
    WHERE l.day IS NOT NULL
),
per_file AS (
    SELECT day, table_name, count(*) FILTER (WHERE text <> '') AS records,
           count(*) FILTER (WHERE bad) AS bad
    FROM line_checks GROUP BY day, table_name
),
day_check AS (
    SELECT coalesce(f.day, s.day) AS day, coalesce(f.table_name, s.table_name) AS table_name,
           f.day IS NOT NULL AS has_csv, s.day IS NOT NULL AS has_schema,
           coalesce(s.schema_ok, false) AS schema_ok,
           CAST(f.records AS BIGINT) AS records,
           CAST(CASE WHEN f.day IS NOT NULL AND coalesce(s.schema_ok, false) THEN f.bad END AS BIGINT) AS bad_records,
           coalesce(f.day IS NOT NULL AND coalesce(s.schema_ok, false) AND f.bad = 0, false) AS loadable
    FROM per_file f FULL OUTER JOIN schemas s ON f.day = s.day AND f.table_name = s.table_name
),
typed_hires AS (
    SELECT day, TRY_CAST(fields[1] AS BIGINT) AS id, nullif(fields[2], '') AS name,
           nullif(fields[3], '') AS hire_datetime, TRY_CAST(fields[4] AS BIGINT) AS department_id,
           TRY_CAST(fields[5] AS BIGINT) AS job_id
    FROM csv_lines WHERE table_name = 'hired_employees' AND text <> ''
),
typed_departments AS (
    SELECT day, TRY_CAST(fields[1] AS BIGINT) AS id, nullif(fields[2], '') AS department
    FROM csv_lines WHERE table_name = 'departments' AND text <> ''
),
typed_jobs AS (
    SELECT day, TRY_CAST(fields[1] AS BIGINT) AS id, nullif(fields[2], '') AS job
    FROM csv_lines WHERE table_name = 'jobs' AND text <> ''
)
