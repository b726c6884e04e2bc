-- One row per record of a successful response.
WITH listed AS (
    SELECT *,
        CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
             WHEN len(json_keys(doc)) > 0 THEN [doc] END AS items
    FROM {{responses}} WHERE status < 400
)
SELECT response_id, table_name, run_date, fetched_at,
    generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS record
FROM listed
WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])
