WITH parsed AS (
    SELECT *, CASE WHEN json_valid(raw_data) AND json_type(CAST(raw_data AS JSON)) = 'OBJECT' THEN CAST(raw_data AS JSON) END AS doc
    FROM bronze_listings WHERE id <> 'unknown'
),
stated AS (
    SELECT *, list_filter(list_zip(json_keys(doc), json_extract(doc, '$.*')), lambda p: p[1] = 'Địa chỉ')[-1][2] AS a,
           list_filter(list_zip(json_keys(doc), json_extract(doc, '$.*')), lambda p: p[1] = 'Ngày đăng')[-1][2] AS d
    FROM parsed
),
texts AS (
    SELECT *, CASE json_type(a) WHEN 'VARCHAR' THEN a ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(a AS VARCHAR) END AS address,
           CASE json_type(d) WHEN 'VARCHAR' THEN d ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(d AS VARCHAR) END AS posted
    FROM stated
),
landings AS (
    SELECT id, kafka_partition AS p, kafka_offset AS o, min(ingested_at) AS landed_at,
           min(coalesce(nullif(trim(string_split(address, ',')[-1], ' '), ''), 'Unknown')) AS city,
           min(CASE WHEN regexp_full_match(posted, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') THEN TRY_CAST(trim(posted, ' ') AS DATE)
                    WHEN regexp_full_match(posted, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
                    THEN CAST(try_strptime(trim(posted, ' '), '%d/%m/%Y') AS DATE) END) AS posted
    FROM texts GROUP BY id, p, o
),
spells AS (
    SELECT id, arg_max(city, (landed_at, p, o)) AS city, CAST(max(landed_at) AS DATE) AS last_day,
           CAST(max(landed_at) AS DATE) - least(CAST(min(landed_at) AS DATE), min(posted)) AS days
    FROM landings GROUP BY id
),
marked AS (SELECT *, max(last_day) OVER () - last_day >= 60 AS gone FROM spells),
counted AS (
    SELECT city, days, sum(count(*)) OVER (PARTITION BY city ORDER BY days DESC) AS at_risk, count(*) FILTER (gone) AS left_count
    FROM marked GROUP BY city, days
)
SELECT city, days, at_risk, left_count, product(1 - left_count / at_risk) OVER (PARTITION BY city ORDER BY days) AS share_online
FROM counted WHERE left_count > 0
