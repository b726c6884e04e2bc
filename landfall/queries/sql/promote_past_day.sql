SELECT table_name, min(landing_date) AS ingestion_date,
    arg_min(raw_rows, landing_date) AS raw_rows, arg_min(bronze_rows, landing_date) AS bronze_rows,
    sum(raw_rows)::BIGINT AS landed_rows
FROM {{landed_day_counts}} GROUP BY table_name
