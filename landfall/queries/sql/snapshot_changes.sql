WITH steps AS (
    SELECT landing_date, lag(landing_date) OVER (ORDER BY landing_date) AS previous_date
    FROM landed_municipalities GROUP BY landing_date QUALIFY previous_date IS NOT NULL
),
cells AS (
    SELECT landing_date AS day, entity AS id, column_name, value
    FROM {{municipality_cells}} SEMI JOIN {{daily_municipalities}} USING (row_id)
),
later AS (FROM steps JOIN cells ON day = landing_date),
earlier AS (FROM steps JOIN cells ON day = previous_date)
SELECT landing_date, id, previous_date,
    CASE WHEN earlier.day IS NULL THEN 'added' WHEN later.day IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    coalesce(list(column_name ORDER BY column_name) FILTER (later.value <> earlier.value), [])
        AS changed_columns
FROM later FULL JOIN earlier USING (landing_date, previous_date, id, column_name)
WHERE later.value IS DISTINCT FROM earlier.value GROUP BY ALL
