SELECT f.id AS property_id, t.anomaly_type
FROM gold_features f CROSS JOIN (VALUES ('PRICE_OUTLIER'), ('PRICE_PER_SQM_OUTLIER')) t(anomaly_type)
WHERE NOT EXISTS (SELECT 1 FROM alert_log a WHERE a.property_id = f.id AND a.anomaly_type = t.anomaly_type)
