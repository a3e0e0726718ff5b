SELECT anomaly_type, severity, CAST(count(*) AS BIGINT) AS alerts,
    CAST(count_if(is_resolved = true) AS BIGINT) AS resolved,
    count_if(is_resolved = true) / count(*) AS resolved_share,
    avg(CASE WHEN is_resolved = true THEN (epoch_us(resolved_at) - epoch_us(detected_at)) / 3600000000.0 END) AS avg_hours_to_resolve
FROM alert_log GROUP BY anomaly_type, severity
