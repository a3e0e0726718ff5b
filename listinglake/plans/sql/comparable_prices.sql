WITH located AS (
    SELECT * FROM gold_features
    WHERE price_per_sqm IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.id, b.id AS other, b.price_per_sqm,
           2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
    FROM located a JOIN located b ON a.area_category = b.area_category AND a.id <> b.id
),
nearest AS (
    SELECT * FROM pairs WHERE km <= 5 QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, other) <= 10
),
valued AS (
    SELECT id, CAST(count(*) AS INTEGER) AS n, median(price_per_sqm) AS middle, max(km) AS farthest FROM nearest GROUP BY id
)
SELECT id, price, coalesce(n, 0) AS comparable_count, middle AS median_price_per_sqm, farthest AS farthest_km,
       middle * area AS estimated_price
FROM located LEFT JOIN valued USING (id)
