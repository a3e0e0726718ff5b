WITH parsed AS (
    SELECT *, CASE WHEN json_valid(raw_data) AND json_type(CAST(raw_data AS JSON)) = 'OBJECT' THEN CAST(raw_data AS JSON) END AS doc
    FROM bronze_listings WHERE id <> 'unknown'
),
stated AS (
    SELECT *, list_filter(list_zip(json_keys(doc), json_extract(doc, '$.*')), lambda p: p[1] = 'Mức giá')[-1][2] AS m FROM parsed
),
texts AS (
    SELECT *, CASE json_type(m) WHEN 'VARCHAR' THEN m ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(m AS VARCHAR) END AS money FROM stated
),
numbers AS (
    SELECT *, TRY_CAST(replace(nullif(regexp_extract(money, '[0-9.,]+', 0), ''), ',', '.') AS DOUBLE) AS amount FROM texts
),
landings AS (
    SELECT id, kafka_partition, kafka_offset, min(ingested_at) AS landed_at,
           min(round(CASE WHEN contains(money, 'tỷ') THEN amount * 1e9 WHEN contains(money, 'triệu') THEN amount * 1e6 END)) AS stated_price
    FROM numbers GROUP BY ALL
),
predictions AS (SELECT DISTINCT id, model_version, predicted_at, predicted_price FROM prediction_log),
paired AS (
    SELECT p.*, l.landed_at, l.kafka_partition, l.kafka_offset, l.stated_price, l.landed_at <= p.predicted_at AS earlier
    FROM predictions p LEFT JOIN landings l USING (id)
),
ranked AS (
    SELECT *, count(*) FILTER (NOT earlier) OVER (PARTITION BY id, model_version) AS later_landings,
           row_number() OVER (PARTITION BY id, model_version
                              ORDER BY coalesce(earlier, false) DESC, landed_at DESC, kafka_partition DESC, kafka_offset DESC) AS place
    FROM paired
)
SELECT id, model_version, predicted_at, predicted_price, CASE WHEN earlier THEN landed_at END AS landed_at,
       CASE WHEN earlier THEN kafka_partition END AS kafka_partition, CASE WHEN earlier THEN kafka_offset END AS kafka_offset,
       CASE WHEN earlier THEN stated_price END AS stated_price,
       CASE WHEN earlier THEN predicted_price - stated_price END AS error_then, later_landings
FROM ranked WHERE place = 1
