-- Each municipality's last row of all.
SELECT * FROM landed_municipalities WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY landing_date DESC, landed_at DESC, row_id DESC
) = 1
