SELECT l.transaction_id, l.model_version, l.scored_at, l.fraud_score, l.latency_ms,
    c.merchant_category, c.merchant_country, c.amount, c.is_fraud AS label, c."timestamp" AS txn_ts
FROM (SELECT DISTINCT * FROM score_log WHERE fraud_score IS NOT NULL) l
JOIN (SELECT DISTINCT ON (transaction_id) * FROM card_txns) c USING (transaction_id)
