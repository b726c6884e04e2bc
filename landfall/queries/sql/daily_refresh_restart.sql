-- A restart lands the latest day again, so raw grows by one copy per landing.
WITH span AS (SELECT min(run_date) AS first, max(run_date) AS last FROM api_responses),
steps (stage, table_name, sees_latest) AS (
    VALUES ('stopped', 'estados', true), ('stopped', 'municipios', false),
        ('restarted', 'estados', true), ('restarted', 'municipios', true)
),
days AS (
    SELECT table_name, run_date, count(*) AS records, count(DISTINCT content) AS bronze_rows,
        run_date = (SELECT first FROM span) AS is_first,
        run_date = (SELECT last FROM span) AS is_last
    FROM {{flat_records}} GROUP BY table_name, run_date
)
SELECT stage, steps.table_name, run_date AS ingestion_date, coalesce(bronze_rows, 0) AS bronze_rows,
    coalesce(records * (is_first::INT + is_last::INT * if(stage = 'stopped', 1, 2)), 0) AS raw_rows
FROM steps
LEFT JOIN days ON days.table_name = steps.table_name AND (is_first OR is_last AND sees_latest)
QUALIFY row_number() OVER (PARTITION BY stage, steps.table_name ORDER BY run_date DESC) = 1
