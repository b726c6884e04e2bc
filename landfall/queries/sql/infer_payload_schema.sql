WITH totals AS (
    SELECT table_name, field_path, count(*) FILTER (kind <> 'null') AS filled,
        list_sort(list(DISTINCT kind) FILTER (kind <> 'null')) AS kinds,
        bool_or(kind = 'integer' AND try_cast(value::VARCHAR AS BIGINT) IS NULL) AS wide
    FROM {{fields}} GROUP BY ALL
),
sizes AS (SELECT table_name, count(*) AS records FROM {{records}} GROUP BY ALL)
SELECT table_name, field_path,
    CASE WHEN kinds = ['integer'] THEN if(wide, 'decimal', 'bigint')
         WHEN kinds IN (['fraction'], ['fraction', 'integer']) THEN 'double'
         WHEN kinds = ['boolean'] THEN 'boolean'
         WHEN kinds = ['list'] THEN 'array'
         ELSE 'string' END AS data_type,
    filled, filled < records AS nullable
FROM totals parent JOIN sizes USING (table_name)
WHERE filled > 0 OR NOT EXISTS (
    FROM totals child
    WHERE child.table_name = parent.table_name
      AND starts_with(child.field_path, parent.field_path || '/')
)
