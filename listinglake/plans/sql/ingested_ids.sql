SELECT DISTINCT id FROM bronze_listings
