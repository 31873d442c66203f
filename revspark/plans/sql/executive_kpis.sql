WITH r AS (
    SELECT *, coalesce(lag(total_mrr) OVER (ORDER BY month), 0.0) AS prev_mrr,
              coalesce(lag(arpu) OVER (ORDER BY month), 0.0) AS prev_arpu,
              row_number() OVER (ORDER BY month DESC) AS rk
    FROM mart_revenue_summary WHERE total_mrr IS NOT NULL
)
SELECT month, total_mrr AS mrr, 12 * total_mrr AS arr, CAST(active_customers AS BIGINT) AS active_customers,
    coalesce(arpu, 0.0) AS arpu,
    coalesce(revenue_quick_ratio, 0.0) AS revenue_quick_ratio,
    coalesce(mrr_growth_pct, 0.0) AS mrr_growth_pct,
    coalesce(gross_churn_rate_pct, 0.0) AS gross_churn_rate_pct,
    total_mrr - prev_mrr AS mrr_delta,
    100.0 * (total_mrr - prev_mrr) / greatest(abs(prev_mrr), 1.0) AS mrr_delta_pct,
    coalesce(arpu, 0.0) - prev_arpu AS arpu_delta,
    100.0 * (coalesce(arpu, 0.0) - prev_arpu) / greatest(abs(prev_arpu), 1.0) AS arpu_delta_pct,
    coalesce(gross_churn_rate_pct, 0.0) < 3 AS churn_ok,
    coalesce(revenue_quick_ratio, 0.0) >= 4 AS quick_ratio_ok
FROM r WHERE rk = 1
