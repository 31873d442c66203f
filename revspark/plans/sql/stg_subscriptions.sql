SELECT
    subscription_id, customer_id, plan AS plan_name, billing_cycle,
    sign(mrr) * floor(abs(mrr) * 100 + 0.5) / 100 AS mrr,
    sign(mrr * 12) * floor(abs(mrr * 12) * 100 + 0.5) / 100 AS arr,
    start_date, end_date, status,
    CAST(date_diff('day', start_date, coalesce(end_date, DATE '2025-01-01')) AS INTEGER) AS subscription_days,
    CAST((year(coalesce(end_date, DATE '2025-01-01')) - year(start_date)) * 12
         + month(coalesce(end_date, DATE '2025-01-01')) - month(start_date) AS INTEGER) AS subscription_months,
    end_date IS NULL AS is_active,
    status = 'churned' AS is_churned,
    status = 'upgraded' AS is_upgraded
FROM subscriptions
WHERE subscription_id IS NOT NULL AND customer_id IS NOT NULL
