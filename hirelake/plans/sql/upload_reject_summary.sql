-- Records set aside per table, problem and column, over all uploads.
WITH ${upload_checked},
problems AS (
    SELECT table_name, 'too_many_fields' AS problem, CAST(NULL AS VARCHAR) AS column_name
    FROM checked WHERE n_fields > k
    UNION ALL
    SELECT table_name, 'missing', unnest(list_filter(list_transform(range(k),
               lambda i: CASE WHEN "values"[i + 1] IS NULL THEN names[i + 1] END), lambda x: x IS NOT NULL))
    FROM checked WHERE class = 'incomplete'
    UNION ALL
    SELECT table_name, 'not_integer', unnest(bad_columns)
    FROM checked WHERE class = 'invalid' AND n_fields <= k
)
SELECT table_name, problem, column_name, count(*) AS records
FROM problems GROUP BY table_name, problem, column_name
