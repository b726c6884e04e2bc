-- One row per landed row and record column, with the value as JSON text ('null' for null).
UNPIVOT (
    SELECT row_id, landing_date, id AS entity,
        coalesce(to_json(COLUMNS(* EXCLUDE (row_id, landing_date, landed_at)))::VARCHAR, 'null')
            AS "\0"
    FROM (SELECT * REPLACE (area_km2 + 0.0 AS area_km2) FROM landed_municipalities)
) ON COLUMNS(* EXCLUDE (row_id, landing_date, entity)) INTO NAME column_name VALUE value
