-- The nested export with one column per leaf.
SELECT id, name, population, aliases, districts,
    microregion.id AS microregion_id, microregion.name AS microregion_name,
    microregion.state.id AS microregion_state_id, microregion.state.code AS microregion_state_code,
    microregion.state.name AS microregion_state_name,
    microregion.state.region.id AS microregion_state_region_id,
    microregion.state.region.name AS microregion_state_region_name,
    urbanarea.id AS urbanarea_id, urbanarea.name AS urbanarea_name,
    centroid.lat AS centroid_lat, centroid.lon AS centroid_lon
FROM nested_municipalities
