SELECT id, price, area, bedrooms, bathrooms, CASE WHEN area > 0 THEN price / area END AS price_per_sqm, coalesce(bedrooms, 0) + coalesce(bathrooms, 0) AS rooms_total FROM silver_listings
