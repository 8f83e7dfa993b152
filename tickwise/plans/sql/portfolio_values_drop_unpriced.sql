SELECT portfolio, batch_id, CAST(sum(quantity * CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS value
FROM leg_prices WHERE registration_price IS NOT NULL GROUP BY portfolio, batch_id
