SELECT id AS municipality_id, position, district.id AS district_id,
    district.name AS district_name, count(*) AS copies
FROM (
    SELECT id, generate_subscripts(districts, 1)::INT AS position, unnest(districts) AS district
    FROM nested_municipalities
)
WHERE id IS NOT NULL AND district IS NOT NULL GROUP BY ALL
