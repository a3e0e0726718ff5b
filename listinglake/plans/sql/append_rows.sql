SELECT * FROM silver_listings UNION ALL SELECT * FROM silver_listings
