SELECT table_name, field_path, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(DISTINCT response_id) AS responses
FROM {{fields}} GROUP BY ALL
