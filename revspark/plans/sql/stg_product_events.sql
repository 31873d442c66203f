SELECT
    event_id, customer_id,
    lower(trim(event_type)) AS event_type,
    CAST(event_date AS DATE) AS event_date,
    CAST(date_trunc('month', CAST(event_date AS DATE)) AS DATE) AS event_month,
    CAST(date_trunc('week', CAST(event_date AS DATE)) AS DATE) AS event_week,
    CASE
        WHEN event_type IN ('login', 'dashboard_view', 'billing_viewed') THEN 'shallow'
        WHEN event_type IN ('report_generated', 'export_csv', 'share_report') THEN 'medium'
        WHEN event_type IN ('api_call', 'integration_added', 'feature_flag_used') THEN 'deep'
        WHEN event_type = 'support_ticket' THEN 'support'
        ELSE 'other'
    END AS event_depth,
    CAST(CASE event_type
        WHEN 'integration_added' THEN 10 WHEN 'api_call' THEN 7 WHEN 'feature_flag_used' THEN 6
        WHEN 'report_generated' THEN 5 WHEN 'share_report' THEN 5 WHEN 'export_csv' THEN 4
        WHEN 'dashboard_view' THEN 3 WHEN 'billing_viewed' THEN 2 WHEN 'login' THEN 1
        WHEN 'support_ticket' THEN -2 ELSE 1 END AS INTEGER) AS engagement_weight
FROM product_events
WHERE event_id IS NOT NULL AND customer_id IS NOT NULL AND event_date IS NOT NULL
