WITH accepted AS (
    FROM {{flat_records}} WHERE table_name IN ('estados', 'municipios')
    QUALIFY NOT bool_or(map_contains(cells, 'ingestion_date')) OVER (PARTITION BY response_id)
), bronze AS (
    SELECT table_name, run_date AS ingestion_date, content, count(*) AS copies
    FROM accepted GROUP BY ALL
), days AS (
    SELECT table_name, ingestion_date, sum(copies)::BIGINT AS raw_rows, count(*) AS bronze_rows
    FROM bronze GROUP BY ALL
), cells AS (
    SELECT *, ingestion_date = min(ingestion_date) OVER (PARTITION BY table_name, cell) AS is_new
    FROM (SELECT table_name, ingestion_date, unnest(content) AS cell FROM bronze)
)
SELECT table_name, ingestion_date, split_part(cell, '=', 1) AS column_name, raw_rows, bronze_rows,
    count(*) AS filled, count(DISTINCT cell) AS distinct_values,
    count(DISTINCT cell) FILTER (is_new) AS new_values
FROM cells JOIN days USING (table_name, ingestion_date)
GROUP BY ALL
