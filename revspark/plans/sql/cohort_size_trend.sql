WITH s AS (SELECT cohort_month, CAST(active_customers AS BIGINT) AS cohort_size FROM mart_cohort_analysis WHERE period_number = 0)
SELECT cohort_month, cohort_size,
    sign(100.0 * (cohort_size - lag(cohort_size) OVER w) / lag(cohort_size) OVER w)
      * floor(abs(100.0 * (cohort_size - lag(cohort_size) OVER w) / lag(cohort_size) OVER w) * 10 + 0.5) / 10 AS mom_growth_pct,
    CASE WHEN count(*) OVER (ORDER BY cohort_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
         THEN avg(cohort_size) OVER (ORDER BY cohort_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS avg_3mo
FROM s WINDOW w AS (ORDER BY cohort_month)
