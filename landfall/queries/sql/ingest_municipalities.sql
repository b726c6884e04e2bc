SELECT run_date AS landing_date, integers['id'] AS id, texts['name'] AS name,
    integers['population'] AS population, numbers['area_km2'] AS area_km2,
    text_lists['aliases'] AS aliases,
    integers['microregion_id'] AS microregion_id, texts['microregion_name'] AS microregion_name,
    integers['microregion_state_id'] AS microregion_state_id,
    texts['microregion_state_code'] AS microregion_state_code,
    texts['microregion_state_name'] AS microregion_state_name,
    integers['microregion_state_region_id'] AS microregion_state_region_id,
    texts['microregion_state_region_name'] AS microregion_state_region_name,
    integers['urbanarea_id'] AS urbanarea_id, texts['urbanarea_name'] AS urbanarea_name
FROM {{typed_cells}} WHERE table_name = 'municipios'
