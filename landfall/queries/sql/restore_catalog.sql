WITH served AS (
    FROM {{landed_day_counts}}
    QUALIFY landing_date = if(table_name = 'estados',
        max(landing_date) OVER (PARTITION BY table_name),
        min(landing_date) OVER (PARTITION BY table_name))
), names AS (
    SELECT table_name, list(column_name) AS names
    FROM (
        SELECT 'estados' AS table_name, column_name FROM (DESCRIBE landed_states)
        UNION ALL SELECT 'municipios', column_name FROM (DESCRIBE landed_municipalities)
    )
    WHERE column_name NOT IN ('row_id', 'landing_date', 'landed_at') GROUP BY ALL
)
SELECT unnest(['raw', 'bronze']) AS layer, table_name, landing_date AS serving_date,
    unnest([raw_rows, bronze_rows]) AS row_count, ids,
    unnest([list_sort(names), list_sort(list_append(names, 'ingestion_date'))]) AS column_names
FROM served JOIN names USING (table_name)
