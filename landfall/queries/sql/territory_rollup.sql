SELECT landing_date, level, unit_id, count(*) AS municipalities,
    (sum(population) FILTER (population >= 0))::BIGINT AS population,
    sum(area_km2) FILTER (area_km2 >= 0 AND isfinite(area_km2)) AS area_km2
FROM (
    SELECT *, unnest(['microregion', 'state', 'region', 'country']) AS level,
        unnest([microregion_id, microregion_state_id, microregion_state_region_id]) AS unit_id
    FROM {{daily_municipalities}}
)
GROUP BY landing_date, level, unit_id
