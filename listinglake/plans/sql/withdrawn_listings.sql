SELECT f.id AS property_id, f.city, f.district, f.price, f.price_category, f.processed_at
FROM gold_features f WHERE NOT EXISTS (SELECT 1 FROM silver_listings s WHERE s.id = f.id)
