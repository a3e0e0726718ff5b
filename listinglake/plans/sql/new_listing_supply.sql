WITH messages AS (
    SELECT *, try(decode(value)) AS text FROM listing_topic
),
decoded AS (
    SELECT "timestamp", "partition", "offset", list_zip(json_keys(CAST(text AS JSON)), json_extract(CAST(text AS JSON), '$.*')) AS pairs
    FROM messages WHERE json_valid(text) AND json_type(CAST(text AS JSON)) = 'OBJECT'
),
stated AS (
    SELECT *, list_filter(pairs, lambda p: p[1] = '_id')[-1][2] AS i, list_filter(pairs, lambda p: p[1] = 'Địa chỉ')[-1][2] AS a
    FROM decoded
),
postings AS (
    SELECT CAST("timestamp" AS DATE) AS day, "timestamp", "partition", "offset",
           CASE json_type(i) WHEN 'VARCHAR' THEN i ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(i AS VARCHAR) END AS id,
           CASE json_type(a) WHEN 'VARCHAR' THEN a ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(a AS VARCHAR) END AS address
    FROM stated
),
ranked AS (
    SELECT day, coalesce(nullif(trim(string_split(address, ',')[-1], ' '), ''), 'Unknown') AS city,
           row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1 AS is_first
    FROM postings WHERE id <> 'unknown'
)
SELECT day, city, count(*) FILTER (is_first) AS new_listings, count(*) FILTER (NOT is_first) AS reposts
FROM ranked GROUP BY day, city
