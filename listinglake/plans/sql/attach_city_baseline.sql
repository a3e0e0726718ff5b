SELECT f.id, f.city, f.price, b.avg_price, b.std_price FROM gold_features f JOIN (SELECT city, CAST(count(*) AS BIGINT) AS listing_count, avg(price) AS avg_price, stddev_samp(price) AS std_price
FROM gold_features WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 5) b ON f.city = b.city
