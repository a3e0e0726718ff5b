WITH parsed AS (
    SELECT *, CASE WHEN json_valid(raw_data) AND json_type(CAST(raw_data AS JSON)) = 'OBJECT'
                   THEN CAST(raw_data AS JSON) END AS doc
    FROM bronze_listings
),
paired AS (
    SELECT *, list_zip(json_keys(doc), json_extract(doc, '$.*')) AS pairs FROM parsed
),
fields AS (
    SELECT *,
        CASE WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Link')[-1][2]) = 'VARCHAR' THEN list_filter(pairs, lambda p: p[1] = 'Link')[-1][2] ->> '$' WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Link')[-1][2]) = 'NULL' THEN NULL ELSE CAST(list_filter(pairs, lambda p: p[1] = 'Link')[-1][2] AS VARCHAR) END AS link,
        CASE WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Mức giá')[-1][2]) = 'VARCHAR' THEN list_filter(pairs, lambda p: p[1] = 'Mức giá')[-1][2] ->> '$' WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Mức giá')[-1][2]) = 'NULL' THEN NULL ELSE CAST(list_filter(pairs, lambda p: p[1] = 'Mức giá')[-1][2] AS VARCHAR) END AS price_text,
        CASE WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Diện tích')[-1][2]) = 'VARCHAR' THEN list_filter(pairs, lambda p: p[1] = 'Diện tích')[-1][2] ->> '$' WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Diện tích')[-1][2]) = 'NULL' THEN NULL ELSE CAST(list_filter(pairs, lambda p: p[1] = 'Diện tích')[-1][2] AS VARCHAR) END AS area_text,
        CASE WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Số phòng ngủ')[-1][2]) = 'VARCHAR' THEN list_filter(pairs, lambda p: p[1] = 'Số phòng ngủ')[-1][2] ->> '$' WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Số phòng ngủ')[-1][2]) = 'NULL' THEN NULL ELSE CAST(list_filter(pairs, lambda p: p[1] = 'Số phòng ngủ')[-1][2] AS VARCHAR) END AS bedrooms_text,
        CASE WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Số toilet')[-1][2]) = 'VARCHAR' THEN list_filter(pairs, lambda p: p[1] = 'Số toilet')[-1][2] ->> '$' WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Số toilet')[-1][2]) = 'NULL' THEN NULL ELSE CAST(list_filter(pairs, lambda p: p[1] = 'Số toilet')[-1][2] AS VARCHAR) END AS bathrooms_text,
        CASE WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Địa chỉ')[-1][2]) = 'VARCHAR' THEN list_filter(pairs, lambda p: p[1] = 'Địa chỉ')[-1][2] ->> '$' WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Địa chỉ')[-1][2]) = 'NULL' THEN NULL ELSE CAST(list_filter(pairs, lambda p: p[1] = 'Địa chỉ')[-1][2] AS VARCHAR) END AS address_text,
        CASE WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Huyện')[-1][2]) = 'VARCHAR' THEN list_filter(pairs, lambda p: p[1] = 'Huyện')[-1][2] ->> '$' WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Huyện')[-1][2]) = 'NULL' THEN NULL ELSE CAST(list_filter(pairs, lambda p: p[1] = 'Huyện')[-1][2] AS VARCHAR) END AS district_text,
        CASE WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Latitude')[-1][2]) = 'VARCHAR' THEN list_filter(pairs, lambda p: p[1] = 'Latitude')[-1][2] ->> '$' WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Latitude')[-1][2]) = 'NULL' THEN NULL ELSE CAST(list_filter(pairs, lambda p: p[1] = 'Latitude')[-1][2] AS VARCHAR) END AS latitude_text,
        CASE WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Longitude')[-1][2]) = 'VARCHAR' THEN list_filter(pairs, lambda p: p[1] = 'Longitude')[-1][2] ->> '$' WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Longitude')[-1][2]) = 'NULL' THEN NULL ELSE CAST(list_filter(pairs, lambda p: p[1] = 'Longitude')[-1][2] AS VARCHAR) END AS longitude_text,
        CASE WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Tiêu đề')[-1][2]) = 'VARCHAR' THEN list_filter(pairs, lambda p: p[1] = 'Tiêu đề')[-1][2] ->> '$' WHEN json_type(list_filter(pairs, lambda p: p[1] = 'Tiêu đề')[-1][2]) = 'NULL' THEN NULL ELSE CAST(list_filter(pairs, lambda p: p[1] = 'Tiêu đề')[-1][2] AS VARCHAR) END AS title_text
    FROM paired
)
SELECT kafka_partition, kafka_offset, id, trim(address_text, ' ') AS location, trim(nullif(string_split(address_text, ',')[-1], ''), ' ') AS city, trim(district_text, ' ') AS district, trim(title_text, ' ') AS description FROM fields
