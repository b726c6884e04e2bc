-- The records of the responses that may land. `cells` maps column names to non-null values, and
-- `content` is equal for two records exactly when they are the same row.
WITH fields AS MATERIALIZED {{fields}},
accepted AS (
    SELECT response_id FROM fields GROUP BY ALL
    HAVING min(column_name) <> '' AND count(DISTINCT column_name) = count(DISTINCT field_path)
),
filled AS (
    SELECT response_id, record_no,
        map_from_entries(list((column_name, value))) AS cells,
        list_sort(list(column_name || '=' || if(
            kind = 'text', value::VARCHAR, regexp_replace(value::VARCHAR, '\.0(,|\]|$)', '\1', 'g')
        ))) AS content
    FROM fields WHERE kind <> 'null' AND response_id IN (FROM accepted) GROUP BY ALL
)
SELECT response_id, record_no, table_name, run_date,
    coalesce(cells, MAP {}) AS cells, coalesce(content, []) AS content
FROM {{records}} LEFT JOIN filled USING (response_id, record_no)
WHERE response_id IN (FROM accepted)
