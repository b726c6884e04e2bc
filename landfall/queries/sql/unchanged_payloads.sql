WITH compared AS (
    SELECT *, lag(response_id) OVER fetches AS previous_response_id,
        CASE body = lag(body) OVER fetches WHEN true THEN 'unchanged' WHEN false THEN 'changed'
             ELSE 'first' END AS verdict
    FROM api_responses WHERE status < 400 AND body IS NOT NULL
    WINDOW fetches AS (PARTITION BY path ORDER BY fetched_at, response_id)
)
SELECT response_id, path, previous_response_id, verdict,
    max(fetched_at) FILTER (verdict <> 'unchanged')
        OVER (PARTITION BY path ORDER BY fetched_at, response_id) AS same_since
FROM compared
