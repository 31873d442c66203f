WITH
spine AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2024-12-02', INTERVAL 1 MONTH)),
live AS (
    SELECT m.month, s.plan_name, s.customer_id, CAST(s.mrr AS DECIMAL(38,2)) AS mrr
    FROM spine m JOIN stg_subscriptions s
      ON m.month >= s.start_date AND m.month < coalesce(s.end_date, DATE '2099-12-31')
    WHERE s.plan_name IN ('Starter', 'Growth', 'Professional', 'Enterprise')
)
SELECT month,
    CAST(sum(mrr) FILTER (WHERE plan_name = 'Starter') AS DOUBLE) AS starter_mrr,
    CAST(sum(mrr) FILTER (WHERE plan_name = 'Growth') AS DOUBLE) AS growth_mrr,
    CAST(sum(mrr) FILTER (WHERE plan_name = 'Professional') AS DOUBLE) AS professional_mrr,
    CAST(sum(mrr) FILTER (WHERE plan_name = 'Enterprise') AS DOUBLE) AS enterprise_mrr,
    CAST(CASE WHEN count(*) FILTER (WHERE plan_name = 'Starter') > 0 THEN count(DISTINCT customer_id) FILTER (WHERE plan_name = 'Starter') END AS BIGINT) AS starter_customers,
    CAST(CASE WHEN count(*) FILTER (WHERE plan_name = 'Growth') > 0 THEN count(DISTINCT customer_id) FILTER (WHERE plan_name = 'Growth') END AS BIGINT) AS growth_customers,
    CAST(CASE WHEN count(*) FILTER (WHERE plan_name = 'Professional') > 0 THEN count(DISTINCT customer_id) FILTER (WHERE plan_name = 'Professional') END AS BIGINT) AS professional_customers,
    CAST(CASE WHEN count(*) FILTER (WHERE plan_name = 'Enterprise') > 0 THEN count(DISTINCT customer_id) FILTER (WHERE plan_name = 'Enterprise') END AS BIGINT) AS enterprise_customers
FROM live GROUP BY month
