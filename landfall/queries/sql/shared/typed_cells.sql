-- Flat records with one map of cells per JSON type.
WITH entries AS (SELECT table_name, run_date, map_entries(cells) AS cells FROM {{flat_records}})
SELECT table_name, run_date,
    map_from_entries([(c.key, try_cast(c.value::VARCHAR AS BIGINT)) FOR c IN cells
        IF json_type(c.value) LIKE '%BIGINT']) AS integers,
    map_from_entries([(c.key, try_cast(c.value::VARCHAR AS DOUBLE)) FOR c IN cells]) AS numbers,
    map_from_entries([(c.key, json_extract_string(c.value, '$')) FOR c IN cells
        IF json_type(c.value) = 'VARCHAR']) AS texts,
    map_from_entries([(c.key, json_extract_string(c.value, '$[*]')) FOR c IN cells
        IF json_type(c.value) = 'ARRAY'
        AND list_has_all(['VARCHAR', 'NULL'], json_type(c.value, '$[*]'))]) AS text_lists
FROM entries
