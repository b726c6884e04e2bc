-- The response log with each row's table, and its body as `doc` if that is strict JSON.
SELECT *,
    string_split(rtrim(split_part(path, '?', 1), '/'), '/')[-1] AS table_name,
    coalesce(status IN (429, 500, 502, 503, 504), true) AS transient,
    CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) THEN body::JSON END AS doc
FROM api_responses
