WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), bytes AS (
    SELECT doc_id, position, data[position:position] AS byte, data[position:position + 49] AS ahead
    FROM (SELECT doc_id, data, unnest(range(1, n_bytes + 1)) AS position FROM texts)
), starts AS (
    SELECT doc_id, position, byte,
        octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats
    FROM bytes
), covered AS (
    SELECT doc_id, position, byte,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS removed
    FROM starts
), marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY position)
        AS opens
    FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY position) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id, n_bytes
