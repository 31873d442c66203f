WITH l AS (SELECT * FROM mart_revenue_summary WHERE total_mrr IS NOT NULL ORDER BY month DESC LIMIT 1),
p AS (
    SELECT 0 AS ord, 'Starter' AS plan_name, starter_mrr AS mrr FROM l
    UNION ALL SELECT 1, 'Growth', growth_mrr FROM l
    UNION ALL SELECT 2, 'Professional', professional_mrr FROM l
    UNION ALL SELECT 3, 'Enterprise', enterprise_mrr FROM l
),
q AS (SELECT * FROM p WHERE mrr > 0)
SELECT plan_name, mrr, 100.0 * mrr / sum(mrr) OVER () AS share_pct,
    row_number() OVER (ORDER BY mrr DESC, ord ASC) = 1 AS is_top
FROM q
