SELECT customer_id,
    list_slice(list_filter([
        CASE WHEN days_since_last_event > 21 THEN {'feature': 'low_recent_engagement', 'impact': 0.4::DOUBLE, 'direction': 'increases'} END,
        CASE WHEN failed_payments >= 2 THEN {'feature': 'payment_failures', 'impact': 0.35::DOUBLE, 'direction': 'increases'} END,
        CASE WHEN support_tickets_90d >= 3 THEN {'feature': 'high_support_volume', 'impact': 0.25::DOUBLE, 'direction': 'increases'} END,
        CASE WHEN health_score < 50 THEN {'feature': 'low_health_score', 'impact': 0.3::DOUBLE, 'direction': 'increases'} END,
        CASE WHEN logins_90d < 3 THEN {'feature': 'minimal_logins', 'impact': 0.2::DOUBLE, 'direction': 'increases'} END
    ], lambda x: x IS NOT NULL), 1, 5) AS risk_factors
FROM int_customer_metrics
