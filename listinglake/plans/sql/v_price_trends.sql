SELECT city, year_month, avg_price, avg_price_per_sqm, listing_count, updated_at FROM gold_trends ORDER BY city, year_month
