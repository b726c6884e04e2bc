SELECT system_name, table_name, landing_date, count(*) AS files,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    min(created_at) AS first_created, max(created_at) AS last_created,
    count(*) FILTER (
        timezone('America/Sao_Paulo', timezone('UTC', created_at))::DATE > landing_date
    ) AS late_files
FROM {{landed_objects}} GROUP BY system_name, table_name, landing_date
