SELECT model_version, model_type, CAST(count(*) AS BIGINT) AS predictions,
    avg(abs(predicted_price - actual_price)) AS mae,
    sqrt(avg((predicted_price - actual_price) * (predicted_price - actual_price))) AS rmse,
    avg(CASE WHEN actual_price <> 0 THEN abs(prediction_error_pct) END) AS mape
FROM prediction_log GROUP BY model_version, model_type
