SELECT industry, coalesce(CAST(sum(CAST(mrr AS DECIMAL(38,2))) AS DOUBLE), 0.0) AS total_mrr
FROM int_customer_metrics WHERE industry IS NOT NULL GROUP BY industry
