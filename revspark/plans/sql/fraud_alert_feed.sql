WITH f AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY model_version ORDER BY scored_at DESC, transaction_id ASC) AS INTEGER) AS rank
    FROM scored_log WHERE fraud_score >= 0.5
)
SELECT model_version, rank, transaction_id, scored_at, fraud_score,
    CASE WHEN fraud_score < 0.8 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level, amount, merchant_category, merchant_country
FROM f WHERE rank <= 50
