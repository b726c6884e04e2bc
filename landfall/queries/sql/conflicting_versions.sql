WITH copies AS (
    SELECT * EXCLUDE (row_id, landed_at), count(*) AS copies FROM landed_municipalities GROUP BY ALL
),
varying AS (
    SELECT landing_date, entity AS id, column_name FROM {{municipality_cells}}
    GROUP BY ALL HAVING count(DISTINCT value) > 1
)
SELECT landing_date, id, sum(copies)::BIGINT AS raw_rows, count(*) AS versions, differing_columns
FROM copies JOIN (
    SELECT landing_date, id, list_sort(list(column_name)) AS differing_columns
    FROM varying GROUP BY ALL
) USING (landing_date, id)
GROUP BY ALL
