WITH messages AS (
    SELECT try(decode(value)) AS text FROM listing_topic
),
decoded AS (
    SELECT CAST(text AS JSON) AS doc FROM messages WHERE json_valid(text) AND json_type(CAST(text AS JSON)) = 'OBJECT'
),
ids AS (
    SELECT list_filter(list_zip(json_keys(doc), json_extract(doc, '$.*')), lambda p: p[1] = '_id')[-1][2] AS id FROM decoded
),
seen AS (
    SELECT doc_id AS id, 'source' AS layer, false AS passes FROM listing_docs
    UNION ALL SELECT CASE json_type(id) WHEN 'VARCHAR' THEN id ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(id AS VARCHAR) END, 'topic', false FROM ids
    UNION ALL SELECT id, 'bronze', false FROM bronze_listings
    UNION ALL SELECT id, 'silver', coalesce(data_quality_score >= 0.6 AND price > 0, false) FROM silver_listings
    UNION ALL SELECT id, 'features', false FROM gold_features
)
SELECT coalesce(id, 'unknown') AS id, bool_or(layer = 'source') AS in_source,
       count(*) FILTER (layer = 'topic') AS messages, count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows, bool_or(passes) AS passes_gate,
       bool_or(layer = 'features') AS in_features,
       CASE WHEN NOT bool_or(layer = 'topic') THEN 'topic' WHEN NOT bool_or(layer = 'bronze') THEN 'bronze'
            WHEN NOT bool_or(layer = 'silver') THEN 'silver' WHEN NOT bool_or(layer = 'features') THEN 'features' END AS missing_from
FROM seen GROUP BY 1
