SELECT month, strftime(month, '%b %y') AS month_label, total_mrr, mrr_3mo_avg
FROM mart_revenue_summary WHERE total_mrr IS NOT NULL
ORDER BY month DESC LIMIT 24
