WITH placed AS (
    SELECT coalesce(city, 'Unknown') AS city, model_version = 'v1.0.0' AS new, prediction_error AS e, prediction_error_pct AS p
    FROM prediction_log LEFT JOIN gold_features USING (id) WHERE model_version IN ('v0.9.0', 'v1.0.0')
),
measured AS (
    SELECT city, count(*) FILTER (NOT new) AS old_count, count(*) FILTER (new) AS new_count,
           avg(abs(e)) FILTER (NOT new) AS old_mae, avg(abs(e)) FILTER (new) AS new_mae,
           sqrt(avg(e * e) FILTER (NOT new)) AS old_rmse, sqrt(avg(e * e) FILTER (new)) AS new_rmse,
           avg(abs(p)) FILTER (NOT new) AS old_mape, avg(abs(p)) FILTER (new) AS new_mape
    FROM placed GROUP BY city
)
SELECT *, new_mae / nullif(old_mae, 0) AS mae_ratio FROM measured
