WITH gated AS (SELECT * FROM silver_listings WHERE data_quality_score >= 0.6 AND price > 0)
SELECT coalesce(city, 'Unknown') AS city, strftime(posted_date, '%Y-%m') AS year_month, avg(price) AS avg_price,
    avg(CASE WHEN area > 0 THEN price / area END) AS avg_price_per_sqm, CAST(count(*) AS BIGINT) AS listing_count
FROM gated WHERE posted_date IS NOT NULL GROUP BY 1, 2
