SELECT microregion_state_id AS state_id,
    trim(regexp_replace(lower(strip_accents(name)), '[^\p{L}\p{N}]+', ' ', 'g')) AS name_key,
    list(id ORDER BY id) AS ids, count(DISTINCT name) AS spellings
FROM {{current_municipalities}}
WHERE name_key <> '' AND state_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
