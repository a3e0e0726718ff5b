WITH parsed AS (
    SELECT *, CASE WHEN json_valid(raw_data) AND json_type(CAST(raw_data AS JSON)) = 'OBJECT' THEN CAST(raw_data AS JSON) END AS doc
    FROM bronze_listings WHERE id <> 'unknown'
),
stated AS (
    SELECT *, list_filter(list_zip(json_keys(doc), json_extract(doc, '$.*')), lambda p: p[1] = 'Mức giá')[-1][2] AS m,
           list_filter(list_zip(json_keys(doc), json_extract(doc, '$.*')), lambda p: p[1] = 'Số phòng ngủ')[-1][2] AS r
    FROM parsed
),
texts AS (
    SELECT *, CASE json_type(m) WHEN 'VARCHAR' THEN m ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(m AS VARCHAR) END AS money,
           CASE json_type(r) WHEN 'VARCHAR' THEN r ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(r AS VARCHAR) END AS rooms
    FROM stated
),
numbers AS (
    SELECT *, TRY_CAST(replace(nullif(regexp_extract(money, '[0-9.,]+', 0), ''), ',', '.') AS DOUBLE) AS amount,
           TRY_CAST(nullif(regexp_extract(rooms, '[0-9]+', 0), '') AS BIGINT) AS bedrooms
    FROM texts
),
landings AS (
    SELECT id, kafka_partition AS p, kafka_offset AS o, min(ingested_at) AS landed_at, min(bedrooms) AS bedrooms,
           min(round(CASE WHEN contains(money, 'tỷ') THEN amount * 1e9 WHEN contains(money, 'triệu') THEN amount * 1e6 END)) AS price
    FROM numbers GROUP BY ALL
),
compared AS (
    SELECT *, row_number() OVER w = 1 OR lag(price) OVER w IS DISTINCT FROM price
              OR lag(bedrooms) OVER w IS DISTINCT FROM bedrooms AS opens
    FROM landings WINDOW w AS (PARTITION BY id ORDER BY landed_at, p, o)
),
numbered AS (
    SELECT *, CAST(sum(CAST(opens AS INTEGER)) OVER (PARTITION BY id ORDER BY landed_at, p, o) AS INTEGER) AS version_no FROM compared
),
versions AS (
    SELECT id, version_no, any_value(price) AS price, any_value(bedrooms) AS bedrooms, min(landed_at) AS first_landed_at,
           count(*) AS landings
    FROM numbered GROUP BY id, version_no
)
SELECT id, version_no, price, bedrooms, lag(price) OVER w AS previous_price, lag(bedrooms) OVER w AS previous_bedrooms,
       first_landed_at, landings
FROM versions WINDOW w AS (PARTITION BY id ORDER BY version_no)
QUALIFY count(*) OVER (PARTITION BY id) > 1
