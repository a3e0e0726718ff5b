WITH parsed AS (
    SELECT CASE WHEN json_valid(raw_data) AND json_type(CAST(raw_data AS JSON)) = 'OBJECT' THEN CAST(raw_data AS JSON) END AS doc
    FROM bronze_listings
),
stated AS (
    SELECT list_filter(list_zip(json_keys(doc), json_extract(doc, '$.*')), lambda p: p[1] = 'Địa chỉ')[-1][2] AS v FROM parsed
),
addresses AS (
    SELECT CASE json_type(v) WHEN 'VARCHAR' THEN v ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(v AS VARCHAR) END AS address_text,
           count(*) AS row_count
    FROM stated GROUP BY 1
),
cities AS (
    SELECT *, trim(nullif(string_split(address_text, ',')[-1], ''), ' ') AS city FROM addresses
),
names AS (
    SELECT name, province FROM province_names UNION SELECT province, province FROM province_names
)
SELECT DISTINCT address_text, city, province,
       CASE WHEN nfc_normalize(city) = nfc_normalize(province) THEN 'unicode'
            WHEN lower(nfc_normalize(city)) = lower(nfc_normalize(province)) THEN 'case' ELSE 'alias' END AS difference,
       row_count
FROM cities JOIN names ON lower(nfc_normalize(city)) = lower(nfc_normalize(name))
WHERE city NOT IN (SELECT province FROM province_names)
