SELECT CAST(count(*) AS BIGINT) AS total_records, CAST(count(DISTINCT city) AS BIGINT) AS unique_cities,
    avg(price) AS avg_price, stddev_samp(price) AS std_price, avg(area) AS avg_area, stddev_samp(area) AS std_area,
    avg(price_per_sqm) AS avg_price_per_sqm,
    CAST(count_if(price_category = 'Budget') AS BIGINT) AS budget_count, CAST(count_if(price_category = 'Standard') AS BIGINT) AS standard_count,
    CAST(count_if(price_category = 'Premium') AS BIGINT) AS premium_count, CAST(count_if(price_category = 'Luxury') AS BIGINT) AS luxury_count
FROM gold_features WHERE price IS NOT NULL AND area IS NOT NULL
