WITH counted AS (
    SELECT table_name, count(content) AS raw_rows, count(DISTINCT content) AS records,
        bool_or(map_contains(cells, 'ingestion_date')) AS reserved
    FROM {{responses}} LEFT JOIN {{flat_records}} USING (response_id, table_name, run_date)
    WHERE status < 400 AND table_name <> '' AND run_date = (SELECT max(run_date) FROM api_responses)
    GROUP BY ALL
)
SELECT table_name,
    CASE WHEN raw_rows = 0 THEN 'empty' WHEN reserved THEN 'refused' ELSE 'promoted' END AS outcome,
    raw_rows, CASE WHEN outcome = 'promoted' THEN records END AS bronze_rows
FROM counted
