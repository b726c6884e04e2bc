SELECT level, unit_id, unit_name AS name, parent_id, landing_date AS last_seen
FROM (
    SELECT landing_date, landed_at, row_id,
        unnest(['municipality', 'microregion', 'state', 'region']) AS level,
        unnest([id, microregion_id, microregion_state_id, microregion_state_region_id]) AS unit_id,
        unnest([name, microregion_name, microregion_state_name, microregion_state_region_name])
            AS unit_name,
        unnest([microregion_id, microregion_state_id, microregion_state_region_id]) AS parent_id
    FROM landed_municipalities
)
WHERE unit_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY level, unit_id ORDER BY landing_date DESC, landed_at DESC, row_id DESC
) = 1
