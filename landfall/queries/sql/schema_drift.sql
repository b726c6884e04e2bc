WITH seen AS (
    SELECT table_name, run_date AS day, field_path,
        string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
    FROM {{fields}} WHERE kind <> 'null' GROUP BY ALL
),
steps AS (
    SELECT *, lag(run_date) OVER (PARTITION BY table_name ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT table_name, run_date FROM {{records}})
),
grid AS (FROM steps JOIN (SELECT DISTINCT table_name, field_path FROM seen) USING (table_name))
SELECT g.table_name, run_date, g.field_path, previous_date,
    CASE WHEN o.kinds IS NULL THEN 'added' WHEN n.kinds IS NULL THEN 'removed' ELSE 'retyped' END
        AS change,
    o.kinds AS old_kinds, n.kinds AS new_kinds
FROM grid g
LEFT JOIN seen o
    ON o.table_name = g.table_name AND o.field_path = g.field_path AND o.day = previous_date
LEFT JOIN seen n ON n.table_name = g.table_name AND n.field_path = g.field_path AND n.day = run_date
WHERE previous_date IS NOT NULL AND o.kinds IS DISTINCT FROM n.kinds
