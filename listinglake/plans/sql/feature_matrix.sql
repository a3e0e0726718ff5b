WITH train AS (SELECT id, coalesce(city, 'Unknown') AS city, coalesce(district, 'Unknown') AS district FROM gold_features WHERE price > 0 AND area > 0),
city_codes AS (SELECT city, CAST(row_number() OVER (ORDER BY city) - 1 AS INT) AS city_encoded FROM (SELECT DISTINCT city FROM train) c),
district_codes AS (SELECT district, CAST(row_number() OVER (ORDER BY district) - 1 AS INT) AS district_encoded FROM (SELECT DISTINCT district FROM train) d)
SELECT f.id, [CAST(coalesce(f.area, 0) AS DOUBLE), CAST(coalesce(f.bedrooms, 0) AS DOUBLE), CAST(coalesce(f.bathrooms, 0) AS DOUBLE),
    CAST(coalesce(f.rooms_total, 0) AS DOUBLE), CAST(coalesce(f.latitude, 0) AS DOUBLE), CAST(coalesce(f.longitude, 0) AS DOUBLE),
    CAST(c.city_encoded AS DOUBLE), CAST(d.district_encoded AS DOUBLE)] AS features, f.price AS label
FROM gold_features f JOIN train t ON t.id = f.id JOIN city_codes c ON c.city = t.city JOIN district_codes d ON d.district = t.district
WHERE f.price > 0 AND f.area > 0
