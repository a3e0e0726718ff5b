WITH gated AS (SELECT * FROM silver_listings WHERE data_quality_score >= 0.6 AND price > 0),
districts AS (
    SELECT coalesce(city, 'Unknown') AS city, coalesce(district, 'Unknown') AS district, CAST(count(*) AS BIGINT) AS listings,
           quantile_cont(price / area, 0.5) AS median_price_per_sqm
    FROM gated WHERE area > 0 GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY median_price_per_sqm DESC, district) AS INT) AS rank FROM districts
