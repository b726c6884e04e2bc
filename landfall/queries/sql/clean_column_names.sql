SELECT *,
    CASE WHEN column_name = '' THEN 'empty'
         WHEN column_name = 'ingestion_date' THEN 'reserved'
         WHEN count(*) OVER (PARTITION BY table_name, column_name) > 1 THEN 'clash'
         ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT table_name, field_path, column_name FROM {{fields}})
