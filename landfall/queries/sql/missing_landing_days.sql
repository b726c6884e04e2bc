WITH objects AS {{landed_objects}},
expected AS (
    SELECT system_name, table_name, (SELECT max(landing_date) FROM objects) AS latest,
        unnest(generate_series(
            min(landing_date), (SELECT max(landing_date) FROM objects), INTERVAL 1 DAY
        ))::DATE AS landing_date
    FROM objects GROUP BY system_name, table_name
),
missing AS (
    SELECT *, landing_date - (row_number() OVER (
        PARTITION BY system_name, table_name ORDER BY landing_date
    ))::INT AS gap
    FROM expected ANTI JOIN objects USING (system_name, table_name, landing_date)
)
SELECT system_name, table_name, min(landing_date) AS gap_start, max(landing_date) AS gap_end,
    count(*)::INT AS days, bool_or(landing_date = latest) AS is_open
FROM missing GROUP BY system_name, table_name, gap
