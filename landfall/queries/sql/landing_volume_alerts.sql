WITH days AS (
    SELECT system_name, table_name, landing_date, max(size_bytes) AS snapshot_bytes
    FROM {{landed_objects}} WHERE size_bytes IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER recent >= 3 THEN median(snapshot_bytes) OVER recent END
        AS usual_bytes,
    CASE WHEN usual_bytes IS NULL THEN 'no_history'
         WHEN snapshot_bytes < usual_bytes / 2 THEN 'low'
         WHEN snapshot_bytes > usual_bytes * 2 THEN 'high' ELSE 'ok' END AS verdict
FROM days
WINDOW recent AS (
    PARTITION BY system_name, table_name ORDER BY landing_date
    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
