SELECT
    coalesce((SELECT max(avg_retention) FROM retention_curve WHERE period_number = 1), 0.0) AS m1_retention,
    coalesce((SELECT max(avg_retention) FROM retention_curve WHERE period_number = 3), 0.0) AS m3_retention,
    coalesce((SELECT max(avg_retention) FROM retention_curve WHERE period_number = 12), 0.0) AS m12_retention,
    (SELECT CAST(count(DISTINCT cohort_month) AS BIGINT) FROM mart_cohort_analysis) AS cohorts
