SELECT model_version, count(*) AS processed, count(*) FILTER (WHERE fraud_score >= 0.5) AS flagged,
    avg(fraud_score) AS mean_score,
    count(*) FILTER (WHERE fraud_score >= 0.5) / greatest(1, count(*)) AS fraud_rate,
    max(scored_at) AS last_scored_at
FROM distinct_scores GROUP BY 1
