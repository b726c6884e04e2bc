-- Rows, distinct records and distinct ids of every landed day of both tables.
WITH copies AS (
    SELECT 'estados' AS table_name, * EXCLUDE (row_id, landed_at), count(*) AS copies
    FROM landed_states GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'municipios' AS table_name, * EXCLUDE (row_id, landed_at), count(*) AS copies
    FROM landed_municipalities GROUP BY ALL
)
SELECT table_name, landing_date,
    sum(copies)::BIGINT AS raw_rows, count(*) AS bronze_rows, count(DISTINCT id) AS ids
FROM copies GROUP BY ALL
