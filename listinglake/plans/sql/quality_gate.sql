SELECT * FROM silver_listings WHERE data_quality_score >= 0.6 AND price > 0
