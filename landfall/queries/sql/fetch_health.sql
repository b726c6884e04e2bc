SELECT table_name, run_date, count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (status < 400) AS served_requests, count(*) AS attempts,
    count(*) FILTER (transient) AS transient_failures, count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status >= 400 AND NOT transient) AS permanent_failures,
    coalesce(sum(strlen(body)) FILTER (status < 400), 0)::BIGINT AS body_bytes,
    avg(elapsed_ms) AS mean_elapsed_ms
FROM {{responses}} GROUP BY ALL
