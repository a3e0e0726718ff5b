SELECT id AS property_id, price, price_per_sqm, area, bedrooms, bathrooms, rooms_total, city, district, latitude, longitude, is_high_value, price_category, area_category FROM gold_features
