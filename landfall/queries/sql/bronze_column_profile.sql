WITH snapshots AS (
    SELECT * EXCLUDE (row_id, landed_at), min(row_id) AS row_id
    FROM landed_municipalities GROUP BY ALL
),
cells AS (
    SELECT *, try_cast(value AS DOUBLE) AS number,
        CASE value[1] WHEN '"' THEN length(json_extract_string(value, '$'))
             WHEN '[' THEN json_array_length(value) END AS size
    FROM {{municipality_cells}} SEMI JOIN snapshots USING (row_id)
)
SELECT landing_date, column_name, count(*) AS row_count,
    count(*) FILTER (value = 'null') AS null_count,
    count(DISTINCT nullif(value, 'null')) AS distinct_values,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value, max(size)::INT AS max_length
FROM cells GROUP BY ALL
