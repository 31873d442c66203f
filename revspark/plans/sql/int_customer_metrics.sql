WITH
active_sub AS (
    SELECT * FROM (
        SELECT customer_id, plan_name, billing_cycle, mrr, arr, is_active AS sub_is_active, start_date AS sub_start_date,
               row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, subscription_id DESC) AS rn
        FROM stg_subscriptions) WHERE rn = 1
),
rev AS (
    SELECT customer_id,
        count(*) AS total_transactions,
        count(*) FILTER (WHERE is_failed) AS failed_payments,
        count(*) FILTER (WHERE is_refunded) AS refunded_payments,
        CAST(sum(CAST(recognized_revenue AS DECIMAL(38,2))) AS DOUBLE) AS ltv,
        CAST(sum(CAST(recognized_revenue AS DECIMAL(38,2))) FILTER (WHERE is_subscription) AS DOUBLE) AS subscription_revenue,
        min(transaction_date) AS first_payment_date,
        max(transaction_date) FILTER (WHERE is_subscription AND status = 'success') AS last_payment_date,
        avg(CAST(recognized_revenue AS DECIMAL(38,2))) FILTER (WHERE is_subscription AND status = 'success') AS avg_transaction_value
    FROM stg_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
),
recent AS (
    SELECT customer_id,
        count(*) AS total_events_90d,
        count(DISTINCT event_date) AS active_days_90d,
        count(*) FILTER (WHERE event_type = 'login') AS logins_90d,
        count(*) FILTER (WHERE event_type = 'support_ticket') AS support_tickets_90d,
        sum(engagement_weight) AS engagement_score_90d,
        max(event_date) AS last_active_date
    FROM stg_product_events
    WHERE event_date >= (SELECT max(event_date) - 90 FROM stg_product_events)
    GROUP BY customer_id
),
alltime AS (
    SELECT customer_id,
        count(*) AS total_events_all,
        count(DISTINCT event_month) AS active_months,
        sum(engagement_weight) AS engagement_score_all,
        max(event_date) AS last_event_date
    FROM stg_product_events GROUP BY customer_id
)
SELECT
    c.customer_id, c.company_name, c.industry, c.country, c.company_size_segment, c.signup_date, c.signup_cohort,
    c.churned_at, c.is_churned, c.days_as_customer, c.months_as_customer, c.csm, c.acquisition_channel,
    c.health_score, c.nps_score, c.seats, c.employee_count,
    s.plan_name, s.billing_cycle, s.mrr, s.arr, s.sub_is_active, s.sub_start_date,
    CAST(coalesce(r.total_transactions, 0) AS BIGINT) AS total_transactions,
    CAST(coalesce(r.failed_payments, 0) AS BIGINT) AS failed_payments,
    CAST(coalesce(r.refunded_payments, 0) AS BIGINT) AS refunded_payments,
    coalesce(r.ltv, 0.0) AS ltv,
    coalesce(r.subscription_revenue, 0.0) AS subscription_revenue,
    r.first_payment_date, r.last_payment_date,
    coalesce(r.avg_transaction_value, 0.0) AS avg_transaction_value,
    CAST(coalesce(e.total_events_90d, 0) AS BIGINT) AS total_events_90d,
    CAST(coalesce(e.active_days_90d, 0) AS BIGINT) AS active_days_90d,
    CAST(coalesce(e.logins_90d, 0) AS BIGINT) AS logins_90d,
    CAST(coalesce(e.support_tickets_90d, 0) AS BIGINT) AS support_tickets_90d,
    CAST(coalesce(e.engagement_score_90d, 0) AS BIGINT) AS engagement_score_90d,
    e.last_active_date,
    CAST(coalesce(a.total_events_all, 0) AS BIGINT) AS total_events_all,
    CAST(coalesce(a.active_months, 0) AS BIGINT) AS active_months,
    CAST(coalesce(a.engagement_score_all, 0) AS BIGINT) AS engagement_score_all,
    a.last_event_date,
    CAST(date_diff('day', a.last_event_date, DATE '2025-01-01') AS INTEGER) AS days_since_last_event,
    CAST(date_diff('day', r.last_payment_date, DATE '2025-01-01') AS INTEGER) AS days_since_last_payment,
    coalesce(r.failed_payments, 0) >= 2 AS has_payment_issues,
    sign(coalesce(r.ltv, 0.0) / nullif(c.months_as_customer, 0))
        * floor(abs(coalesce(r.ltv, 0.0) / nullif(c.months_as_customer, 0)) * 100 + 0.5) / 100 AS avg_monthly_revenue
FROM stg_customers c
LEFT JOIN active_sub s USING (customer_id)
LEFT JOIN rev r USING (customer_id)
LEFT JOIN recent e USING (customer_id)
LEFT JOIN alltime a USING (customer_id)
