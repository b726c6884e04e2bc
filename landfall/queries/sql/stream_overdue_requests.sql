SELECT q.request_id, q.path, q.requested_at, count(r.response_id) AS attempts
FROM api_requests q
LEFT JOIN api_responses r ON r.request_id = q.request_id
    AND r.fetched_at BETWEEN q.requested_at AND q.requested_at + INTERVAL 10 MINUTE
GROUP BY ALL HAVING count(*) FILTER (r.status < 400) = 0
