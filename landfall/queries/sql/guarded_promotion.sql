WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY landing_date) AS day_no
    FROM {{landed_day_counts}}
),
decisions AS (
    SELECT table_name, day_no, landing_date, ids, NULL::BIGINT AS baseline_ids, true AS promoted,
        landing_date AS serving_date, ids AS serving_ids
    FROM days WHERE day_no = 1
    UNION ALL
    SELECT d.table_name, d.day_no, d.landing_date, d.ids, p.serving_ids,
        10 * d.ids >= 9 * p.serving_ids AS passes,
        if(passes, d.landing_date, p.serving_date), if(passes, d.ids, p.serving_ids)
    FROM decisions p JOIN days d ON d.table_name = p.table_name AND d.day_no = p.day_no + 1
)
SELECT table_name, landing_date, ids, baseline_ids, promoted, serving_date FROM decisions
