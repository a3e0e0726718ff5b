WITH silver AS (SELECT *, count(*) OVER (PARTITION BY id) AS same FROM silver_listings),
features AS (SELECT *, count(*) OVER (PARTITION BY id) AS same FROM gold_features),
market AS (SELECT *, count(*) OVER (PARTITION BY city, district, property_type) AS same FROM gold_market),
trends AS (SELECT *, count(*) OVER (PARTITION BY city, year_month) AS same FROM gold_trends),
predictions AS (SELECT *, count(*) OVER (PARTITION BY id, model_version) AS same FROM prediction_log),
alerts AS (SELECT *, count(*) OVER (PARTITION BY alert_id) AS same FROM alert_log),
models AS (SELECT *, count(*) OVER (PARTITION BY model_id) AS same FROM model_registry),
checks AS (
    SELECT 'silver_listings' AS table_name, 'key_missing' AS check_name, id IS NULL AS failed FROM silver
    UNION ALL SELECT 'silver_listings', 'key_repeated', id IS NOT NULL AND same > 1 FROM silver
    UNION ALL SELECT 'silver_listings', 'not_upstream', id IS NOT NULL AND id NOT IN (SELECT id FROM bronze_listings WHERE id IS NOT NULL) FROM silver
    UNION ALL SELECT 'silver_listings', 'price', price IS NULL OR isnan(price) OR price <= 0 FROM silver
    UNION ALL SELECT 'silver_listings', 'area', area IS NULL OR isnan(area) OR area <= 0 FROM silver
    UNION ALL SELECT 'silver_listings', 'bedrooms', bedrooms IS NULL FROM silver
    UNION ALL SELECT 'silver_listings', 'location', coalesce(location, '') = '' FROM silver
    UNION ALL SELECT 'silver_listings', 'city', coalesce(city, '') = '' FROM silver
    UNION ALL SELECT 'gold_features', 'key_missing', id IS NULL FROM features
    UNION ALL SELECT 'gold_features', 'key_repeated', id IS NOT NULL AND same > 1 FROM features
    UNION ALL SELECT 'gold_features', 'not_upstream', id IS NOT NULL AND id NOT IN (SELECT id FROM silver WHERE id IS NOT NULL) FROM features
    UNION ALL SELECT 'gold_market', 'key_missing', city IS NULL OR district IS NULL OR property_type IS NULL FROM market
    UNION ALL SELECT 'gold_market', 'key_repeated', city IS NOT NULL AND district IS NOT NULL AND property_type IS NOT NULL AND same > 1 FROM market
    UNION ALL SELECT 'gold_trends', 'key_missing', city IS NULL OR year_month IS NULL FROM trends
    UNION ALL SELECT 'gold_trends', 'key_repeated', city IS NOT NULL AND year_month IS NOT NULL AND same > 1 FROM trends
    UNION ALL SELECT 'prediction_log', 'key_missing', id IS NULL OR model_version IS NULL FROM predictions
    UNION ALL SELECT 'prediction_log', 'key_repeated', id IS NOT NULL AND model_version IS NOT NULL AND same > 1 FROM predictions
    UNION ALL SELECT 'prediction_log', 'not_upstream', id IS NOT NULL AND id NOT IN (SELECT id FROM features WHERE id IS NOT NULL) FROM predictions
    UNION ALL SELECT 'alert_log', 'key_missing', alert_id IS NULL FROM alerts
    UNION ALL SELECT 'alert_log', 'key_repeated', alert_id IS NOT NULL AND same > 1 FROM alerts
    UNION ALL SELECT 'alert_log', 'not_upstream', property_id IS NOT NULL AND property_id NOT IN (SELECT id FROM features WHERE id IS NOT NULL) FROM alerts
    UNION ALL SELECT 'model_registry', 'key_missing', model_id IS NULL FROM models
    UNION ALL SELECT 'model_registry', 'key_repeated', model_id IS NOT NULL AND same > 1 FROM models
)
SELECT table_name, check_name, count(*) AS rows_checked, count(*) FILTER (failed) AS rows_failed
FROM checks GROUP BY table_name, check_name
