SELECT model_version, count(*) AS total, count(*) FILTER (WHERE fraud_score >= 0.5) AS flagged FROM scored_log GROUP BY 1
