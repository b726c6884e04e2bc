SELECT m.landing_date, m.id, m.microregion_state_id AS state_id, s.landing_date AS state_date,
    s.code AS state_code, s.name AS state_name, s.region_id,
    CASE WHEN m.microregion_state_id IS NULL THEN 'no_state'
         WHEN s.id IS NULL THEN 'unknown_state'
         WHEN s.code IS DISTINCT FROM m.microregion_state_code
           OR s.name IS DISTINCT FROM m.microregion_state_name
           OR s.region_id IS DISTINCT FROM m.microregion_state_region_id THEN 'mismatch'
         ELSE 'ok' END AS verdict
FROM {{daily_municipalities}} AS m
LEFT JOIN landed_states s ON s.id = m.microregion_state_id AND s.landing_date <= m.landing_date
QUALIFY row_number() OVER (
    PARTITION BY m.row_id ORDER BY s.landing_date DESC, s.landed_at DESC, s.row_id DESC
) = 1
