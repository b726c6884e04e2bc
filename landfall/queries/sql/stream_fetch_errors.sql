SELECT table_name, date_trunc('hour', fetched_at) AS hour_start, count(*) AS attempts,
    count(*) FILTER (transient) AS transient_failures, count(*) FILTER (status = 429) AS throttled,
    max(elapsed_ms) AS max_elapsed_ms
FROM {{responses}} GROUP BY ALL
