SELECT landing_date, id, name, population, microregion_state_id,
    [reason FOR reason IN [
        CASE WHEN id IS NULL THEN 'no_id' END,
        CASE WHEN trim(coalesce(name, ''), E' \t\r\n') = '' THEN 'blank_name' END,
        CASE WHEN population < 0 THEN 'negative_population' END,
        CASE WHEN microregion_state_id IS NULL THEN 'no_state' END
    ] IF reason IS NOT NULL] AS reasons
FROM (SELECT DISTINCT * EXCLUDE (row_id, landed_at) FROM landed_municipalities)
WHERE len(reasons) > 0
