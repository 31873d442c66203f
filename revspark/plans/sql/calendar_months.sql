SELECT DISTINCT transaction_month AS month FROM stg_transactions WHERE transaction_month IS NOT NULL
