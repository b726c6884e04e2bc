WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, fetched_at) AS slot FROM {{responses}}
),
bad AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) * INTERVAL 10 MINUTE AS outage
    FROM slotted GROUP BY slot HAVING count_if(transient) >= 2 AND avg(transient::INT) > 0.5
)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTE AS ended_at, count(*) AS attempts,
    count(*) FILTER (transient) AS failures,
    count(DISTINCT request_id) FILTER (transient) AS requests_hit
FROM slotted JOIN bad USING (slot) GROUP BY outage
