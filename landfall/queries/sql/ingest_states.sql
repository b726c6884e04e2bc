SELECT run_date AS landing_date, integers['id'] AS id, texts['code'] AS code,
    texts['name'] AS name, integers['region_id'] AS region_id, texts['region_name'] AS region_name
FROM {{typed_cells}} WHERE table_name = 'estados'
