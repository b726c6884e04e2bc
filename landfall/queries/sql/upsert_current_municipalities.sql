WITH seen AS (SELECT id, min(landing_date) AS first_seen FROM landed_municipalities GROUP BY id)
SELECT * EXCLUDE (row_id, landing_date, landed_at), landing_date AS last_seen,
    landing_date = (SELECT max(landing_date) FROM landed_municipalities) AS is_active
FROM {{current_municipalities}} JOIN seen USING (id)
