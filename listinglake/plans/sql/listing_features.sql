WITH gated AS (SELECT * FROM silver_listings WHERE data_quality_score >= 0.6 AND price > 0),
quartiles AS (
    SELECT coalesce(nullif(q[1], 0), 1e9) AS p25, coalesce(nullif(q[2], 0), 3e9) AS p50, coalesce(nullif(q[3], 0), 7e9) AS p75
    FROM (SELECT quantile_cont(price, [0.25, 0.5, 0.75]) AS q FROM gated) x
),
best AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT coalesce(id, 'unknown') AS id, * EXCLUDE (id),
               row_number() OVER (PARTITION BY coalesce(id, 'unknown') ORDER BY data_quality_score DESC NULLS LAST, processed_at DESC NULLS LAST, price DESC NULLS LAST, area DESC NULLS LAST, bedrooms DESC NULLS LAST, bathrooms DESC NULLS LAST, city DESC NULLS LAST, district DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
        FROM gated) r
    WHERE rn = 1
)
SELECT b.id, b.price, CASE WHEN b.area > 0 THEN b.price / b.area END AS price_per_sqm, b.area, b.bedrooms, b.bathrooms,
    coalesce(b.bedrooms, 0) + coalesce(b.bathrooms, 0) AS rooms_total, b.city, b.district, b.latitude, b.longitude,
    coalesce(b.price > q.p75, false) AS is_high_value,
    CASE WHEN b.price <= q.p25 THEN 'Budget' WHEN b.price <= q.p50 THEN 'Standard' WHEN b.price <= q.p75 THEN 'Premium' ELSE 'Luxury' END AS price_category,
    CASE WHEN b.area < 50 THEN 'Small' WHEN b.area < 100 THEN 'Medium' WHEN b.area < 200 THEN 'Large' ELSE 'Very Large' END AS area_category
FROM best b, quartiles q
