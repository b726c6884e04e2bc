-- One row per record and field, at any depth.
WITH RECURSIVE walk AS (
    SELECT response_id, table_name, run_date, fetched_at, record_no,
        []::VARCHAR[] AS keys, record AS value
    FROM {{records}}
    UNION ALL
    SELECT response_id, table_name, run_date, fetched_at, record_no,
        list_append(walk.keys, member.key), member.value
    FROM walk, json_each(walk.value) AS member
    WHERE json_type(walk.value) = 'OBJECT'
)
SELECT *,
    array_to_string(['/' || replace(replace(k, '~', '~0'), '/', '~1') FOR k IN keys], '')
        AS field_path,
    left(regexp_replace(lower(array_to_string(keys, '_')), '[^\p{L}\p{N}_]', '', 'g'), 300)
        AS column_name,
    CASE json_type(value)
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'text' WHEN 'ARRAY' THEN 'list'
        ELSE if(regexp_full_match(value::VARCHAR, '-?[0-9]+'), 'integer', 'fraction')
    END AS kind
FROM walk WHERE json_type(value) <> 'OBJECT'
