WITH c AS (SELECT * FROM retention_curve),
a AS (SELECT avg(mrr) AS avg_mrr FROM int_customer_metrics)
SELECT c.*,
    coalesce(sum(avg_retention / 100.0) OVER (ORDER BY period_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS cumulative_months_retained,
    sign(coalesce(sum(avg_retention / 100.0) OVER (ORDER BY period_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) * a.avg_mrr)
      * floor(abs(coalesce(sum(avg_retention / 100.0) OVER (ORDER BY period_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) * a.avg_mrr) + 0.5) AS estimated_ltv
FROM c, a
