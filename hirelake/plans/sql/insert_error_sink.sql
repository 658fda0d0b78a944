-- Insert error records of the invalid rows of every routed upload.
WITH ${upload_checked}
SELECT upload_id, file_name AS file, ordinal AS index,
       CASE WHEN n_fields > k
            THEN [{'reason': 'too_many_fields', 'location': CAST(NULL AS VARCHAR),
                   'message': 'record has ' || n_fields || ' fields; table ' || table_name
                              || ' has ' || k || ' columns'}]
            ELSE list_transform(bad_columns, lambda c: {'reason': 'invalid_integer', 'location': c,
                   'message': 'not a 64-bit integer: ' || coalesce("values"[list_position(names, c)], '')})
       END AS errors
FROM checked WHERE class = 'invalid'
