SELECT city, district, property_type, avg_price, median_price, min_price, max_price, avg_price_per_sqm, total_listings, avg_area, avg_bedrooms, updated_at FROM gold_market
