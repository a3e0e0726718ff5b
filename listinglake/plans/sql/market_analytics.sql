WITH gated AS (SELECT * FROM silver_listings WHERE data_quality_score >= 0.6 AND price > 0)
SELECT coalesce(city, 'Unknown') AS city, coalesce(district, 'Unknown') AS district, coalesce(property_type, 'Unknown') AS property_type,
    avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price, min(price) AS min_price, max(price) AS max_price,
    avg(CASE WHEN area > 0 THEN price / area END) AS avg_price_per_sqm, CAST(count(*) AS BIGINT) AS total_listings, avg(area) AS avg_area, avg(bedrooms) AS avg_bedrooms
FROM gated GROUP BY 1, 2, 3
