WITH source AS (
    SELECT * FROM {{declared_municipalities}} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landing_date DESC, response_id DESC, record_no DESC
    ) = 1
),
target AS {{current_municipalities}}
SELECT id, s.name, s.population, s.microregion_id,
    CASE WHEN t.id IS NULL THEN 'inserted'
         WHEN s.name IS DISTINCT FROM t.name OR s.population IS DISTINCT FROM t.population
           OR s.microregion_id IS DISTINCT FROM t.microregion_id THEN 'updated'
         ELSE 'unchanged' END AS action
FROM source s LEFT JOIN target t USING (id)
UNION ALL
SELECT id, name, population, microregion_id, 'kept' FROM target ANTI JOIN source USING (id)
