WITH r AS (SELECT merchant_id, avg(is_fraud) AS rate FROM card_txns WHERE "timestamp" < TIMESTAMP '2024-12-01' GROUP BY 1)
SELECT c.transaction_id, c.merchant_id, coalesce(r.rate, 0.0) AS merchant_fraud_rate
FROM card_txns c LEFT JOIN r USING (merchant_id)
