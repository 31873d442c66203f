SELECT period_number,
    sign(avg(retention_rate)) * floor(abs(avg(retention_rate)) * 10 + 0.5) / 10 AS avg_retention,
    sign(quantile_cont(retention_rate, 0.5)) * floor(abs(quantile_cont(retention_rate, 0.5)) * 10 + 0.5) / 10 AS median_retention,
    sign(quantile_cont(retention_rate, 0.25)) * floor(abs(quantile_cont(retention_rate, 0.25)) * 10 + 0.5) / 10 AS p25_retention,
    sign(quantile_cont(retention_rate, 0.75)) * floor(abs(quantile_cont(retention_rate, 0.75)) * 10 + 0.5) / 10 AS p75_retention,
    CAST(count(*) AS BIGINT) AS cohort_count
FROM mart_cohort_analysis GROUP BY period_number
