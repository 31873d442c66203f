SELECT c.signup_cohort AS cohort_month, a.month, count(*) AS active_customers,
       CAST((year(a.month) - year(c.signup_cohort)) * 12 + month(a.month) - month(c.signup_cohort) AS INTEGER) AS period_number
FROM (
    SELECT DISTINCT s.customer_id, m.month
    FROM stg_subscriptions s
    JOIN (SELECT CAST(range AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2024-12-02', INTERVAL 1 MONTH)) m
      ON m.month >= s.start_date AND m.month < coalesce(s.end_date, DATE '2099-12-31')
) a
JOIN stg_customers c USING (customer_id)
GROUP BY 1, 2
