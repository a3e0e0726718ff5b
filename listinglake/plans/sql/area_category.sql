SELECT id, area, CASE WHEN area < 50 THEN 'Small' WHEN area < 100 THEN 'Medium' WHEN area < 200 THEN 'Large' ELSE 'Very Large' END AS area_category FROM silver_listings
