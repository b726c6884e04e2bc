-- Each municipality's last row of each day.
SELECT * FROM landed_municipalities WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, landing_date ORDER BY landed_at DESC, row_id DESC) = 1
