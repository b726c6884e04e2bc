WITH run AS (SELECT max(run_date) AS day FROM api_responses),
replies AS (
    SELECT request_id, response_id,
        row_number() OVER (PARTITION BY request_id ORDER BY response_id) AS attempts
    FROM api_responses
),
landed AS (
    SELECT string_split(rtrim(split_part(path, '?', 1), '/'), '/')[-1] AS table_name, content
    FROM api_requests JOIN {{fetches}} USING (request_id)
    JOIN replies USING (request_id, attempts) JOIN {{flat_records}} USING (response_id)
    WHERE dt = (SELECT day::VARCHAR FROM run)
)
SELECT table_name, (FROM run) AS run_date,
    count(content) AS raw_rows, count(DISTINCT content) AS bronze_rows
FROM (VALUES ('estados'), ('municipios')) AS tables (table_name) LEFT JOIN landed USING (table_name)
GROUP BY table_name
