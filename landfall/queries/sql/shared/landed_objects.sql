-- The distinct objects that lie in a proper day folder.
WITH parsed AS (
    SELECT DISTINCT *, regexp_extract(
        object_key,
        '^([^/]+)/([^/]+)/year=(\d{4})/month=(\d\d)/day=(\d\d)/[^/]*\.parquet$',
        ['s', 't', 'y', 'm', 'd']
    ) AS part
    FROM landing_files
)
SELECT part.s AS system_name, part.t AS table_name, size_bytes, created_at,
    try_cast(nullif(part.y, '0000') || '-' || part.m || '-' || part.d AS DATE) AS landing_date
FROM parsed WHERE landing_date IS NOT NULL
