SELECT * FROM (
    SELECT 'total' AS series_key, month, total_mrr AS value FROM mart_revenue_summary
    UNION ALL SELECT 'Starter', month, starter_mrr FROM mart_revenue_summary
    UNION ALL SELECT 'Growth', month, growth_mrr FROM mart_revenue_summary
    UNION ALL SELECT 'Professional', month, professional_mrr FROM mart_revenue_summary
    UNION ALL SELECT 'Enterprise', month, enterprise_mrr FROM mart_revenue_summary
) WHERE value IS NOT NULL AND value > 0
