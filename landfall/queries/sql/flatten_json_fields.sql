SELECT response_id, record_no, field_path, len(keys)::INT AS depth,
    if(f.kind IN ('integer', 'fraction'), 'number', f.kind) AS kind,
    CASE WHEN f.kind IN ('text', 'boolean') THEN json_extract_string(value, '$') END AS text_value,
    CASE WHEN f.kind IN ('integer', 'fraction') THEN value::VARCHAR::DOUBLE END AS number_value,
    CASE WHEN f.kind = 'list' THEN json_array_length(value)::INT END AS list_size
FROM {{fields}} AS f WHERE table_name = 'indicadores'
