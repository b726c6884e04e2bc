SELECT system_name, table_name, landing_date,
    (max(landing_date) OVER () - landing_date)::INT AS age_days, count(*) AS files,
    coalesce(sum(size_bytes), 0)::BIGINT AS freed_bytes
FROM {{landed_objects}} GROUP BY system_name, table_name, landing_date
QUALIFY age_days >= 14
    AND landing_date < max(landing_date) OVER (PARTITION BY system_name, table_name)
