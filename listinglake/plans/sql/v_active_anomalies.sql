SELECT alert_id, property_id, anomaly_type, anomaly_score, expected_value, actual_value, description, severity, detected_at
FROM alert_log WHERE is_resolved = false ORDER BY severity DESC, detected_at DESC
