SELECT transaction_id, model_version,
    sign(fraud_score) * floor(abs(fraud_score) * 1000000 + 0.5) / 1000000 AS fraud_score,
    CASE WHEN fraud_score < 0.3 THEN 'LOW' WHEN fraud_score < 0.5 THEN 'MEDIUM' WHEN fraud_score < 0.8 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level,
    fraud_score >= 0.5 AS is_fraud,
    CASE WHEN fraud_score < 0.5 THEN 'APPROVE' WHEN fraud_score < 0.8 THEN 'REVIEW' ELSE 'DECLINE' END AS decision,
    0.5 AS threshold_used
FROM scored_log
