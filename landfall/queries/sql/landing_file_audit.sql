WITH parsed AS (
    SELECT DISTINCT object_key, size_bytes, regexp_extract(
        object_key,
        '^([^/]*)/([^/]*)/year=(\d+)/month=(\d+)/day=(\d+)/([^/]*\.parquet)$',
        ['s', 't', 'y', 'm', 'd', 'file']
    ) AS part
    FROM landing_files
),
judged AS (
    SELECT *, try_cast(nullif(part.y, '0000') || '-' || part.m || '-' || part.d AS DATE) AS day,
        CASE WHEN list_bool_or([s[1] IN ('_', '.') FOR s IN string_split(object_key, '/')])
             THEN 'hidden'
             WHEN coalesce(part.file, '') = '' THEN 'bad_layout'
             WHEN part.s = '' OR part.t = '' OR contains(part.t, '?') THEN 'bad_table'
             WHEN day IS NULL OR len(part.y) <> 4 OR len(part.m) > 2 OR len(part.d) > 2
             THEN 'bad_date'
             WHEN len(part.m) = 1 OR len(part.d) = 1 THEN 'unpadded'
             WHEN size_bytes = 0 THEN 'empty_file' ELSE 'ok' END AS verdict
    FROM parsed
)
SELECT object_key, verdict,
    CASE WHEN verdict IN ('unpadded', 'empty_file', 'ok') THEN day END AS landing_date,
    part.s || '/' || part.t || strftime(landing_date, '/year=%Y/month=%m/day=%d/') || part.file
        AS proper_key
FROM judged
