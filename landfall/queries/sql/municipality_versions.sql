WITH starts AS (
    SELECT id, name, population, microregion_id, landing_date AS valid_from,
        row_number() OVER days AS day_no, count(*) OVER (PARTITION BY id) AS all_days
    FROM {{daily_municipalities}}
    WINDOW days AS (PARTITION BY id ORDER BY landing_date)
    QUALIFY (name, population, microregion_id)
        IS DISTINCT FROM lag((name, population, microregion_id)) OVER days
)
SELECT id, (row_number() OVER versions)::INT AS version_no, name, population, microregion_id,
    valid_from, lead(valid_from) OVER versions AS valid_to,
    coalesce(lead(day_no) OVER versions, all_days + 1) - day_no AS days_seen
FROM starts WINDOW versions AS (PARTITION BY id ORDER BY valid_from)
