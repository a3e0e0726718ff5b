WITH gated AS (SELECT * FROM silver_listings WHERE data_quality_score >= 0.6 AND price > 0),
best AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT coalesce(id, 'unknown') AS id, * EXCLUDE (id),
               row_number() OVER (PARTITION BY coalesce(id, 'unknown') ORDER BY data_quality_score DESC NULLS LAST, processed_at DESC NULLS LAST, property_type DESC NULLS LAST, price DESC NULLS LAST, area DESC NULLS LAST, bedrooms DESC NULLS LAST, bathrooms DESC NULLS LAST, location DESC NULLS LAST, city DESC NULLS LAST, district DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, description DESC NULLS LAST, posted_date DESC NULLS LAST) AS rn
        FROM gated) r
    WHERE rn = 1
)
SELECT id, property_type, price, area, bedrooms, bathrooms, location, city, district, latitude, longitude, description, posted_date, processed_at, data_quality_score FROM best
