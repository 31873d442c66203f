WITH months AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
paid AS (
    SELECT m.month, s.customer_id, sum(s.mrr::DECIMAL(18, 2)) AS mrr
    FROM months m JOIN stg_subscriptions s ON s.start_date <= m.month AND m.month < coalesce(s.end_date, DATE '2099-12-31')
    WHERE s.mrr > 0 GROUP BY ALL
),
pairs AS (
    SELECT (b.month + INTERVAL 12 MONTH)::DATE AS month, b.mrr AS b, coalesce(c.mrr, 0) AS c
    FROM paid b LEFT JOIN paid c ON c.customer_id = b.customer_id AND c.month = b.month + INTERVAL 12 MONTH
    WHERE b.month <= DATE '2023-12-01'
)
SELECT month, count(*) AS base_customers, count(*) FILTER (WHERE c > 0) AS retained_customers,
    sum(b)::DOUBLE AS base_mrr, sum(greatest(c - b, 0))::DOUBLE AS expansion_mrr,
    coalesce(sum(b - c) FILTER (WHERE c > 0 AND c < b), 0)::DOUBLE AS contraction_mrr,
    coalesce(sum(b) FILTER (WHERE c = 0), 0)::DOUBLE AS churned_mrr, sum(c)::DOUBLE AS current_mrr,
    100 * sum(c)::DOUBLE / sum(b)::DOUBLE AS nrr_pct, 100 * sum(least(b, c))::DOUBLE / sum(b)::DOUBLE AS grr_pct
FROM pairs GROUP BY month
