WITH codes AS (
    SELECT 'plan_name' AS col, v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT coalesce(plan_name, 'Unknown') AS v FROM int_customer_metrics)
    UNION ALL SELECT 'billing_cycle', v, row_number() OVER (ORDER BY v) - 1 FROM (SELECT DISTINCT coalesce(billing_cycle, 'Unknown') AS v FROM int_customer_metrics)
    UNION ALL SELECT 'country', v, row_number() OVER (ORDER BY v) - 1 FROM (SELECT DISTINCT coalesce(country, 'Unknown') AS v FROM int_customer_metrics)
    UNION ALL SELECT 'industry', v, row_number() OVER (ORDER BY v) - 1 FROM (SELECT DISTINCT coalesce(industry, 'Unknown') AS v FROM int_customer_metrics)
)
SELECT m.customer_id, CAST(m.is_churned AS INTEGER) AS label,
    CAST(days_as_customer AS DOUBLE) AS days_as_customer, CAST(months_as_customer AS DOUBLE) AS months_as_customer,
    coalesce(CAST(mrr AS DOUBLE), 299.0) AS mrr, coalesce(CAST(seats AS DOUBLE), 1.0) AS seats,
    coalesce(CAST(employee_count AS DOUBLE), 10.0) AS employee_count, coalesce(CAST(health_score AS DOUBLE), 70.0) AS health_score,
    CAST(total_transactions AS DOUBLE) AS total_transactions,
    coalesce(CAST(failed_payments AS DOUBLE), 0.0) AS failed_payments, coalesce(CAST(refunded_payments AS DOUBLE), 0.0) AS refunded_payments,
    coalesce(CAST(total_events_90d AS DOUBLE), 0.0) AS total_events_90d, coalesce(CAST(active_days_90d AS DOUBLE), 0.0) AS active_days_90d,
    coalesce(CAST(logins_90d AS DOUBLE), 0.0) AS logins_90d, coalesce(CAST(support_tickets_90d AS DOUBLE), 0.0) AS support_tickets_90d,
    coalesce(CAST(engagement_score_90d AS DOUBLE), 0.0) AS engagement_score_90d, coalesce(CAST(engagement_score_all AS DOUBLE), 0.0) AS engagement_score_all,
    coalesce(CAST(active_months AS DOUBLE), 0.0) AS active_months,
    coalesce(CAST(days_since_last_event AS DOUBLE), 365.0) AS days_since_last_event,
    coalesce(CAST(days_since_last_payment AS DOUBLE), 60.0) AS days_since_last_payment,
    CAST(cp.code AS DOUBLE) AS plan_encoded, CAST(cb.code AS DOUBLE) AS billing_encoded,
    CAST(cc.code AS DOUBLE) AS country_encoded, CAST(ci.code AS DOUBLE) AS industry_encoded
FROM int_customer_metrics m
JOIN codes cp ON cp.col = 'plan_name' AND cp.v = coalesce(m.plan_name, 'Unknown')
JOIN codes cb ON cb.col = 'billing_cycle' AND cb.v = coalesce(m.billing_cycle, 'Unknown')
JOIN codes cc ON cc.col = 'country' AND cc.v = coalesce(m.country, 'Unknown')
JOIN codes ci ON ci.col = 'industry' AND ci.v = coalesce(m.industry, 'Unknown')
