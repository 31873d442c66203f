SELECT date_trunc('minute', scored_at) AS window_start, date_trunc('minute', scored_at) + INTERVAL 1 MINUTE AS window_end,
    model_version,
    CASE WHEN fraud_score < 0.3 THEN 'LOW' WHEN fraud_score < 0.5 THEN 'MEDIUM' WHEN fraud_score < 0.8 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level,
    count(*) AS count
FROM distinct_scores GROUP BY 1, 2, 3, 4
