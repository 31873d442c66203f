WITH m AS (SELECT merchant_id, avg(is_fraud) AS r, count(*) AS n FROM card_txns GROUP BY merchant_id),
d AS (SELECT device_fingerprint, count(DISTINCT user_id) AS u FROM card_txns WHERE device_fingerprint IS NOT NULL GROUP BY 1)
SELECT c.transaction_id, m.r AS merchant_fraud_rate, CAST(m.n AS BIGINT) AS merchant_txn_count,
    CAST(d.u AS BIGINT) AS device_user_count, CASE WHEN d.u > 1 THEN 1 ELSE 0 END AS device_is_shared,
    CASE WHEN c.merchant_category IN ('jewelry', 'electronics', 'atm', 'transfer') THEN 1 ELSE 0 END AS is_high_risk_category
FROM card_txns c LEFT JOIN m USING (merchant_id) LEFT JOIN d USING (device_fingerprint)
