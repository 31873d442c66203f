SELECT CAST(count(*) AS BIGINT) AS total_customers,
    CAST(count(*) FILTER (WHERE rfm_segment = 'Champions') AS BIGINT) AS champions,
    100.0 * count(*) FILTER (WHERE rfm_segment = 'Champions') / count(*) AS champions_pct,
    coalesce(CAST(sum(CAST(mrr AS DECIMAL(38,2))) FILTER (WHERE rfm_segment = 'Champions') AS DOUBLE), 0.0) AS champions_mrr,
    CAST(count(*) FILTER (WHERE rfm_segment IN ('At Risk', 'Can''t Lose Them')) AS BIGINT) AS at_risk,
    100.0 * count(*) FILTER (WHERE rfm_segment IN ('At Risk', 'Can''t Lose Them')) / count(*) AS at_risk_pct,
    coalesce(CAST(sum(CAST(mrr AS DECIMAL(38,2))) FILTER (WHERE rfm_segment IN ('At Risk', 'Can''t Lose Them')) AS DOUBLE), 0.0) AS at_risk_mrr,
    avg(health_score) AS avg_health_score
FROM rfm_profile
