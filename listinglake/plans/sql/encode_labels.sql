WITH train AS (SELECT id, coalesce(city, 'Unknown') AS city, coalesce(district, 'Unknown') AS district FROM gold_features WHERE price > 0 AND area > 0),
city_codes AS (SELECT city, CAST(row_number() OVER (ORDER BY city) - 1 AS INT) AS city_encoded FROM (SELECT DISTINCT city FROM train) c),
district_codes AS (SELECT district, CAST(row_number() OVER (ORDER BY district) - 1 AS INT) AS district_encoded FROM (SELECT DISTINCT district FROM train) d)
SELECT t.id, t.city, t.district, c.city_encoded, d.district_encoded FROM train t JOIN city_codes c USING (city) JOIN district_codes d USING (district)
