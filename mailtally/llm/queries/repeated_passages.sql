WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
places AS (
    SELECT doc_id, place, data[place:place] AS byte,
        CASE WHEN place + 199 <= octet_length(data) THEN md5_number(data[place:place + 199]) END AS passage
    FROM (SELECT *, unnest(generate_series(1, octet_length(data))) AS place FROM texts)
),
repeats AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM places),
covered AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS is_removed
    FROM repeats
),
spans AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM texts LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
