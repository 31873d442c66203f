SELECT
    transaction_id, customer_id, subscription_id,
    CAST(transaction_date AS DATE) AS transaction_date,
    CAST(date_trunc('month', CAST(transaction_date AS DATE)) AS DATE) AS transaction_month,
    CAST(date_trunc('year', CAST(transaction_date AS DATE)) AS DATE) AS transaction_year,
    sign(amount) * floor(abs(amount) * 100 + 0.5) / 100 AS amount,
    currency, transaction_type, status,
    CASE WHEN status = 'success' THEN sign(amount) * floor(abs(amount) * 100 + 0.5) / 100 ELSE 0.0 END
        AS recognized_revenue,
    transaction_type IN ('monthly_subscription', 'annual_subscription') AS is_subscription,
    transaction_type = 'churn' AS is_churn,
    transaction_type = 'upgrade' AS is_upgrade,
    status = 'failed' AS is_failed,
    status = 'refunded' AS is_refunded
FROM billing_txns
WHERE transaction_id IS NOT NULL
