SELECT rfm_segment,
    CAST(count(*) AS BIGINT) AS customer_count,
    sign(100.0 * count(*) / (SELECT count(*) FROM rfm_profile)) * floor(abs(100.0 * count(*) / (SELECT count(*) FROM rfm_profile)) * 10 + 0.5) / 10 AS pct_of_total,
    sign(avg(ltv)) * floor(abs(avg(ltv)) + 0.5) AS avg_ltv,
    sign(CAST(sum(CAST(mrr AS DECIMAL(38,2))) AS DOUBLE)) * floor(abs(CAST(sum(CAST(mrr AS DECIMAL(38,2))) AS DOUBLE)) + 0.5) AS total_mrr,
    sign(avg(health_score)) * floor(abs(avg(health_score)) * 10 + 0.5) / 10 AS avg_health_score,
    sign(avg(rfm_score)) * floor(abs(avg(rfm_score)) * 100 + 0.5) / 100 AS avg_rfm_score,
    CAST(count(*) FILTER (WHERE is_churned) AS BIGINT) AS churned_count,
    sign(100.0 * count(*) FILTER (WHERE is_churned) / count(*)) * floor(abs(100.0 * count(*) FILTER (WHERE is_churned) / count(*)) * 10 + 0.5) / 10 AS churn_rate_pct,
    CAST(min(segment_priority) AS INTEGER) AS priority
FROM rfm_profile GROUP BY rfm_segment
