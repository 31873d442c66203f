SELECT count(*) AS "rows", CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS positives,
    count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM card_txns
