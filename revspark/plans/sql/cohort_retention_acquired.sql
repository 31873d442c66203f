WITH act AS (SELECT * FROM cohort_activity WHERE period_number BETWEEN 0 AND 24),
sizes AS (SELECT signup_cohort AS cohort_month, count(*) AS cohort_size FROM stg_customers GROUP BY 1)
SELECT
    cohort_month,
    CAST(cohort_size AS BIGINT) AS cohort_size,
    period_number,
    CAST(active_customers AS BIGINT) AS active_customers,
    sign(100.0 * active_customers / nullif(cohort_size, 0)) * floor(abs(100.0 * active_customers / nullif(cohort_size, 0)) * 10 + 0.5) / 10 AS retention_rate,
    CAST(lag(active_customers) OVER (PARTITION BY cohort_month ORDER BY period_number) - active_customers AS BIGINT) AS churned_this_period
FROM act LEFT JOIN sizes USING (cohort_month)
