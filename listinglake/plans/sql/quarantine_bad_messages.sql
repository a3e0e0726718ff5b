WITH messages AS (
    SELECT "partition", "offset", value, try(decode(value)) AS text FROM listing_topic
),
classified AS (
    SELECT "partition", "offset", value,
        CASE WHEN text IS NULL THEN 'invalid_utf8'
             WHEN NOT json_valid(text) THEN 'not_json'
             WHEN json_type(CAST(text AS JSON)) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM messages
)
SELECT "partition", "offset", reason, value FROM classified WHERE reason IS NOT NULL
