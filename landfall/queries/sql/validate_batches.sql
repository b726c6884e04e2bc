WITH shapes AS (
    SELECT response_id, count(DISTINCT field_path) AS field_count,
        count(DISTINCT field_path) FILTER (contains(field_path, '.')) AS dotted_fields,
        list(DISTINCT column_name) AS names
    FROM {{fields}} GROUP BY ALL
),
sizes AS (SELECT response_id, count(*) AS row_count FROM {{records}} GROUP BY ALL)
SELECT response_id,
    CASE WHEN status IS NULL OR status >= 400 THEN 'http_error'
         WHEN doc IS NULL THEN 'malformed'
         WHEN json(doc)::VARCHAR IN ('[]', '{}', 'null', 'false', '""')
           OR try_cast(json(doc)::VARCHAR AS DOUBLE) = 0 THEN 'empty'
         WHEN sizes.row_count IS NULL THEN 'not_records'
         WHEN names IS NULL THEN 'no_columns'
         WHEN list_contains(names, '') THEN 'empty_name'
         WHEN len(names) < shapes.field_count THEN 'name_clash'
         WHEN list_contains(names, 'ingestion_date') THEN 'reserved_name'
         ELSE 'ok' END AS verdict,
    coalesce(row_count, 0) AS row_count, coalesce(field_count, 0) AS field_count,
    coalesce(dotted_fields, 0) AS dotted_fields
FROM {{responses}} LEFT JOIN sizes USING (response_id) LEFT JOIN shapes USING (response_id)
