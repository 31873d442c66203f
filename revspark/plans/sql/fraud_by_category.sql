SELECT model_version, merchant_category, avg(CASE WHEN fraud_score >= 0.5 THEN 1.0 ELSE 0.0 END) AS flag_rate, count(*) AS count
FROM scored_log WHERE merchant_category IS NOT NULL GROUP BY 1, 2
