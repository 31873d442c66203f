WITH
calendar AS (SELECT DISTINCT transaction_month AS month FROM stg_transactions WHERE transaction_month IS NOT NULL),
cm AS (
    SELECT d.month, s.customer_id, s.subscription_id, CAST(s.mrr AS DECIMAL(38,2)) AS mrr
    FROM calendar d JOIN stg_subscriptions s
      ON d.month >= s.start_date AND d.month < coalesce(s.end_date, DATE '2099-12-31')
    WHERE s.mrr > 0
),
mv AS (
    SELECT *, lag(mrr) OVER (PARTITION BY customer_id ORDER BY month, subscription_id) AS prev_mrr FROM cm
),
typed AS (
    SELECT *, CASE WHEN prev_mrr IS NULL THEN 'new' WHEN mrr > prev_mrr THEN 'expansion'
                   WHEN mrr < prev_mrr THEN 'contraction' ELSE 'retained' END AS t
    FROM mv
),
m AS (
    SELECT month,
        count(DISTINCT customer_id) AS active_customers,
        sum(mrr) AS total_mrr,
        sum(mrr) FILTER (WHERE t = 'new') AS new_mrr,
        sum(mrr - prev_mrr) FILTER (WHERE t = 'expansion') AS expansion_mrr,
        sum(prev_mrr - mrr) FILTER (WHERE t = 'contraction') AS contraction_mrr,
        sum(mrr) FILTER (WHERE t = 'retained') AS retained_mrr,
        count(*) FILTER (WHERE t = 'new') AS new_customers,
        count(*) FILTER (WHERE t = 'expansion') AS expanded_customers,
        count(*) FILTER (WHERE t = 'contraction') AS contracted_customers
    FROM typed GROUP BY month
),
ch AS (
    SELECT CAST(date_trunc('month', end_date) AS DATE) AS month,
           count(DISTINCT customer_id) AS churned_customers, -sum(CAST(mrr AS DECIMAL(38,2))) AS churn_mrr
    FROM stg_subscriptions WHERE end_date IS NOT NULL AND status = 'churned' GROUP BY 1
),
j AS (
    SELECT m.month, m.active_customers, CAST(m.total_mrr AS DOUBLE) AS total_mrr, CAST(m.new_mrr AS DOUBLE) AS new_mrr,
        CAST(m.expansion_mrr AS DOUBLE) AS expansion_mrr, CAST(m.contraction_mrr AS DOUBLE) AS contraction_mrr,
        CAST(m.retained_mrr AS DOUBLE) AS retained_mrr, m.new_customers, m.expanded_customers, m.contracted_customers,
        ch.churned_customers, CAST(ch.churn_mrr AS DOUBLE) AS churn_mrr, CAST(lag(m.total_mrr) OVER (ORDER BY m.month) AS DOUBLE) AS prev_total
    FROM m LEFT JOIN ch USING (month)
)
SELECT
    month,
    CAST(active_customers AS BIGINT) AS active_customers,
    coalesce(total_mrr, 0.0) AS total_mrr,
    sign(coalesce(total_mrr, 0.0) * 12) * floor(abs(coalesce(total_mrr, 0.0) * 12) * 100 + 0.5) / 100 AS total_arr,
    coalesce(new_mrr, 0.0) AS new_mrr,
    coalesce(expansion_mrr, 0.0) AS expansion_mrr,
    coalesce(contraction_mrr, 0.0) AS contraction_mrr,
    coalesce(retained_mrr, 0.0) AS retained_mrr,
    coalesce(churn_mrr, 0.0) AS churn_mrr,
    coalesce(new_mrr, 0.0) + coalesce(expansion_mrr, 0.0) - coalesce(contraction_mrr, 0.0) + coalesce(churn_mrr, 0.0) AS net_new_mrr,
    CAST(new_customers AS BIGINT) AS new_customers,
    CAST(coalesce(churned_customers, 0) AS BIGINT) AS churned_customers,
    CAST(expanded_customers AS BIGINT) AS expanded_customers,
    CAST(contracted_customers AS BIGINT) AS contracted_customers,
    sign(total_mrr / active_customers) * floor(abs(total_mrr / active_customers) * 100 + 0.5) / 100 AS arpu,
    sign(100.0 * (total_mrr - prev_total) / nullif(prev_total, 0))
        * floor(abs(100.0 * (total_mrr - prev_total) / nullif(prev_total, 0)) * 100 + 0.5) / 100 AS mrr_growth_pct,
    sign(100.0 * abs(coalesce(churn_mrr, 0.0)) / nullif(prev_total, 0))
        * floor(abs(100.0 * abs(coalesce(churn_mrr, 0.0)) / nullif(prev_total, 0)) * 100 + 0.5) / 100 AS gross_churn_rate_pct
FROM j
