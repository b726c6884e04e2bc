WITH keyed AS (
    SELECT request_id, string_split(rtrim(split_part(path, '?', 1), '/'), '/')[-1] AS table_name,
        CASE WHEN coalesce(dt, '') = ''
             THEN timezone('America/Sao_Paulo', timezone('UTC', requested_at))::DATE
             WHEN regexp_full_match(dt, '\d{4}-\d\d-\d\d') AND dt >= '0001'
             THEN try_cast(dt AS DATE) END AS landing_date
    FROM api_requests
)
SELECT *, strftime(landing_date, '%Y') AS year, strftime(landing_date, '%m') AS month,
    strftime(landing_date, '%d') AS day,
    CASE WHEN landing_date IS NULL THEN 'bad_date' WHEN table_name = '' THEN 'bad_path'
         ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'ok'
         THEN 'geo/' || table_name || strftime(landing_date, '/year=%Y/month=%m/day=%d')
    END AS location
FROM keyed
