SELECT table_name, landing_date AS ingestion_date, raw_rows, bronze_rows, ids
FROM {{landed_day_counts}}
