WITH
spine AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2024-12-02', INTERVAL 1 MONTH)),
live AS (
    SELECT m.month, s.plan_name, s.customer_id, CAST(s.mrr AS DECIMAL(38,2)) AS mrr
    FROM spine m JOIN stg_subscriptions s
      ON m.month >= s.start_date AND m.month < coalesce(s.end_date, DATE '2099-12-31')
),
p AS (
    SELECT month,
        CAST(sum(mrr) FILTER (WHERE plan_name = 'Starter') AS DOUBLE) AS starter_mrr,
        CAST(sum(mrr) FILTER (WHERE plan_name = 'Growth') AS DOUBLE) AS growth_mrr,
        CAST(sum(mrr) FILTER (WHERE plan_name = 'Professional') AS DOUBLE) AS professional_mrr,
        CAST(sum(mrr) FILTER (WHERE plan_name = 'Enterprise') AS DOUBLE) AS enterprise_mrr,
        CASE WHEN count(*) FILTER (WHERE plan_name = 'Starter') > 0 THEN count(DISTINCT customer_id) FILTER (WHERE plan_name = 'Starter') END AS starter_customers,
        CASE WHEN count(*) FILTER (WHERE plan_name = 'Growth') > 0 THEN count(DISTINCT customer_id) FILTER (WHERE plan_name = 'Growth') END AS growth_customers,
        CASE WHEN count(*) FILTER (WHERE plan_name = 'Professional') > 0 THEN count(DISTINCT customer_id) FILTER (WHERE plan_name = 'Professional') END AS professional_customers,
        CASE WHEN count(*) FILTER (WHERE plan_name = 'Enterprise') > 0 THEN count(DISTINCT customer_id) FILTER (WHERE plan_name = 'Enterprise') END AS enterprise_customers
    FROM live GROUP BY month
)
SELECT r.*,
    p.starter_mrr, p.growth_mrr, p.professional_mrr, p.enterprise_mrr,
    CAST(p.starter_customers AS BIGINT) AS starter_customers, CAST(p.growth_customers AS BIGINT) AS growth_customers,
    CAST(p.professional_customers AS BIGINT) AS professional_customers, CAST(p.enterprise_customers AS BIGINT) AS enterprise_customers,
    sign((r.new_mrr + r.expansion_mrr) / nullif(abs(r.churn_mrr) + r.contraction_mrr, 0))
        * floor(abs((r.new_mrr + r.expansion_mrr) / nullif(abs(r.churn_mrr) + r.contraction_mrr, 0)) * 100 + 0.5) / 100 AS revenue_quick_ratio,
    CAST(sum(CAST(r.total_mrr AS DECIMAL(38,2))) OVER (ORDER BY r.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_mrr,
    CAST(round(avg(CAST(r.total_mrr AS DECIMAL(38,2))) OVER (ORDER BY r.month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS mrr_3mo_avg
FROM int_monthly_revenue r LEFT JOIN p USING (month)
