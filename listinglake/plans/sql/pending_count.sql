SELECT CAST(count(*) AS BIGINT) AS pending FROM (SELECT b.* FROM bronze_listings b
WHERE NOT EXISTS (SELECT 1 FROM silver_listings s WHERE s.id = coalesce(b.id, 'unknown'))) p
