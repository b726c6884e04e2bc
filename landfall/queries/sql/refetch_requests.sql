WITH grouped AS (
    SELECT q.path,
        coalesce(nullif(q.dt, ''),
            timezone('America/Sao_Paulo', timezone('UTC', requested_at))::DATE::VARCHAR) AS dt,
        count(DISTINCT request_id) AS requests, count(response_id) AS attempts,
        arg_max_null(status, response_id) AS last_status
    FROM api_requests q LEFT JOIN {{responses}} USING (request_id)
    GROUP BY 1, 2 HAVING count(doc) FILTER (status < 400) = 0
)
SELECT *,
    CASE WHEN attempts = 0 THEN 'unanswered'
         WHEN coalesce(last_status IN (429, 500, 502, 503, 504), true) THEN 'transient'
         WHEN last_status < 400 THEN 'malformed' ELSE 'permanent' END AS reason
FROM grouped
