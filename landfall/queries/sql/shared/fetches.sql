-- How each request ends when the response log answers its attempts.
WITH replies AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY response_id) AS attempt
    FROM {{responses}}
),
possible AS (
    SELECT request_id, attempt, status, retry_after, body, coalesce(transient, true) AS transient,
        coalesce(min(attempt) FILTER (NOT replies.transient) OVER (PARTITION BY request_id), 4)
            AS attempts
    FROM (SELECT request_id, unnest([1, 2, 3, 4]) AS attempt FROM api_requests)
    LEFT JOIN replies USING (request_id, attempt)
)
SELECT request_id, attempts::INT AS attempts, status,
    CASE WHEN transient THEN 'exhausted' WHEN status < 400 THEN 'ok' ELSE 'http_error' END
        AS outcome,
    sum(CASE WHEN attempt >= attempts THEN 0 WHEN retry_after > 0 THEN retry_after
             ELSE attempt - 1 END) OVER (PARTITION BY request_id)::BIGINT AS wait_seconds,
    CASE WHEN status < 400 THEN body END AS body
FROM possible QUALIFY attempt = attempts
