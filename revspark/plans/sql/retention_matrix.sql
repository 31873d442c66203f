SELECT cohort_month, strftime(cohort_month, '%b %Y') AS cohort_label, 100.0 AS month_0,
    max(retention_rate) FILTER (WHERE period_number = 1) AS month_1, max(retention_rate) FILTER (WHERE period_number = 2) AS month_2,
    max(retention_rate) FILTER (WHERE period_number = 3) AS month_3, max(retention_rate) FILTER (WHERE period_number = 4) AS month_4,
    max(retention_rate) FILTER (WHERE period_number = 5) AS month_5, max(retention_rate) FILTER (WHERE period_number = 6) AS month_6,
    max(retention_rate) FILTER (WHERE period_number = 7) AS month_7, max(retention_rate) FILTER (WHERE period_number = 8) AS month_8,
    max(retention_rate) FILTER (WHERE period_number = 9) AS month_9, max(retention_rate) FILTER (WHERE period_number = 10) AS month_10,
    max(retention_rate) FILTER (WHERE period_number = 11) AS month_11, max(retention_rate) FILTER (WHERE period_number = 12) AS month_12,
    max(retention_rate) FILTER (WHERE period_number = 13) AS month_13, max(retention_rate) FILTER (WHERE period_number = 14) AS month_14,
    max(retention_rate) FILTER (WHERE period_number = 15) AS month_15, max(retention_rate) FILTER (WHERE period_number = 16) AS month_16,
    max(retention_rate) FILTER (WHERE period_number = 17) AS month_17, max(retention_rate) FILTER (WHERE period_number = 18) AS month_18,
    max(retention_rate) FILTER (WHERE period_number = 19) AS month_19, max(retention_rate) FILTER (WHERE period_number = 20) AS month_20,
    max(retention_rate) FILTER (WHERE period_number = 21) AS month_21, max(retention_rate) FILTER (WHERE period_number = 22) AS month_22,
    max(retention_rate) FILTER (WHERE period_number = 23) AS month_23, max(retention_rate) FILTER (WHERE period_number = 24) AS month_24
FROM mart_cohort_analysis GROUP BY cohort_month
