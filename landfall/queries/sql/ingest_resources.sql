SELECT table_name, run_date,
    'geo/' || table_name || strftime(run_date, '/year=%Y/month=%m/day=%d') AS location,
    count(DISTINCT response_id) AS responses, count(*) AS row_count,
    list_sort(list_distinct(flatten(list(map_keys(cells))))) AS column_names,
    sum(cardinality(cells))::BIGINT AS filled_cells
FROM {{flat_records}} WHERE table_name <> '' GROUP BY table_name, run_date
