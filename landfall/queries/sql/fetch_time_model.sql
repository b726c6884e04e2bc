WITH points AS (
    SELECT table_name, elapsed_ms AS y, strlen(body) / 1000 AS x FROM {{responses}}
    WHERE status < 400 AND body IS NOT NULL AND elapsed_ms IS NOT NULL
),
lines AS (
    SELECT table_name, regr_intercept(y, x) AS base_ms, regr_slope(y, x) AS ms_per_kb
    FROM points GROUP BY ALL HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT table_name, count(*) AS samples, base_ms, ms_per_kb,
    sqrt(avg(pow(y - base_ms - ms_per_kb * x, 2))) AS rmse_ms
FROM points LEFT JOIN lines USING (table_name) GROUP BY ALL
