-- The municipality records under their declared keys.
WITH picked AS (
    SELECT response_id, record_no, run_date,
        json_extract(record, ['/id', '/population', '/micro-region/id', '/micro-region/State/id',
            '/micro-region/State/Region/id', '/Urban Area/id']) AS integer_values,
        json_extract(record, ['/Name', '/micro-region/name', '/micro-region/State/code',
            '/micro-region/State/name', '/micro-region/State/Region/name', '/Urban Area/name'])
            AS text_values,
        json_extract(record, '/area_km2') AS area, json_extract(record, '/aliases') AS names
    FROM {{records}} WHERE table_name = 'municipios'
),
typed AS (
    SELECT *,
        [if(json_type(v) LIKE '%BIGINT', try_cast(v::VARCHAR AS BIGINT), NULL)
            FOR v IN integer_values] AS integers,
        [if(json_type(v) = 'VARCHAR', json_extract_string(v, '$'), NULL)
            FOR v IN text_values] AS texts
    FROM picked
)
SELECT response_id, record_no, run_date AS landing_date,
    integers[1] AS id, texts[1] AS name, integers[2] AS population,
    try_cast(area::VARCHAR AS DOUBLE) AS area_km2,
    CASE WHEN json_type(names) = 'ARRAY'
          AND list_has_all(['VARCHAR', 'NULL'], json_type(names, '$[*]'))
         THEN json_extract_string(names, '$[*]') END AS aliases,
    integers[3] AS microregion_id, texts[2] AS microregion_name,
    integers[4] AS microregion_state_id, texts[3] AS microregion_state_code,
    texts[4] AS microregion_state_name,
    integers[5] AS microregion_state_region_id, texts[5] AS microregion_state_region_name,
    integers[6] AS urbanarea_id, texts[6] AS urbanarea_name
FROM typed
