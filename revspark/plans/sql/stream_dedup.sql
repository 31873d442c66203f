SELECT transaction_id, user_id, merchant_id, amount, "timestamp", received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn
    FROM score_requests WHERE transaction_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT transaction_id, user_id, merchant_id, amount, "timestamp", received_at FROM score_requests WHERE transaction_id IS NULL
