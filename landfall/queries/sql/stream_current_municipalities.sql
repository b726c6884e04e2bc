SELECT id, name, population, microregion_id, landing_date, landed_at, landings
FROM {{current_municipalities}}
JOIN (SELECT id, count(*) AS landings FROM landed_municipalities GROUP BY id) USING (id)
