SELECT
    customer_id,
    trim(company_name) AS company_name,
    upper(trim(industry)) AS industry,
    upper(trim(country)) AS country,
    plan AS plan_name,
    billing_cycle, seats, employee_count, signup_date, churned_at, csm, acquisition_channel,
    sign(health_score) * floor(abs(health_score) * 10 + 0.5) / 10 AS health_score,
    nps_score,
    is_churned <> 0 AS is_churned,
    CAST(date_diff('day', signup_date, DATE '2025-01-01') AS INTEGER) AS days_as_customer,
    CAST((2025 - year(signup_date)) * 12 + 1 - month(signup_date) AS INTEGER) AS months_as_customer,
    CAST(date_trunc('month', signup_date) AS DATE) AS signup_cohort,
    CASE
        WHEN employee_count BETWEEN 1 AND 10 THEN 'Micro (1-10)'
        WHEN employee_count BETWEEN 11 AND 50 THEN 'Small (11-50)'
        WHEN employee_count BETWEEN 51 AND 200 THEN 'Mid-Market (51-200)'
        WHEN employee_count BETWEEN 201 AND 1000 THEN 'Enterprise (201-1000)'
        ELSE 'Large Enterprise (1000+)'
    END AS company_size_segment
FROM accounts
WHERE customer_id IS NOT NULL
