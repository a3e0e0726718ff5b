WITH gated AS (SELECT * FROM silver_listings WHERE data_quality_score >= 0.6 AND price > 0),
quartiles AS (
    SELECT coalesce(nullif(q[1], 0), 1e9) AS p25, coalesce(nullif(q[2], 0), 3e9) AS p50, coalesce(nullif(q[3], 0), 7e9) AS p75
    FROM (SELECT quantile_cont(price, [0.25, 0.5, 0.75]) AS q FROM gated) x
)
SELECT g.id, g.price, q.p25, q.p50, q.p75 FROM gated g, quartiles q
