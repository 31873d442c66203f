WITH m AS (SELECT *, lag(mrr) OVER (PARTITION BY customer_id ORDER BY month, subscription_id) AS prev_mrr FROM customer_months)
SELECT *, CASE WHEN prev_mrr IS NULL THEN 'new' WHEN mrr > prev_mrr THEN 'expansion'
               WHEN mrr < prev_mrr THEN 'contraction' ELSE 'retained' END AS mrr_type
FROM m
