SELECT request_id, rtrim(base_url, '/') || '/' || ltrim(path, '/') AS url,
    attempts, status, outcome, wait_seconds, body
FROM api_requests JOIN {{fetches}} USING (request_id)
