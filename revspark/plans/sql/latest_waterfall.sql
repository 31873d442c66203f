WITH l AS (SELECT * FROM mart_revenue_summary WHERE total_mrr IS NOT NULL ORDER BY month DESC LIMIT 1)
SELECT 'New' AS component, coalesce(new_mrr, 0.0) AS amount FROM l
UNION ALL SELECT 'Expansion', coalesce(expansion_mrr, 0.0) FROM l
UNION ALL SELECT 'Contraction', 0.0 - coalesce(contraction_mrr, 0.0) FROM l
UNION ALL SELECT 'Churn', coalesce(churn_mrr, 0.0) FROM l
