SELECT r.*, m.company_name, m.plan_name, m.mrr, m.ltv, m.health_score, m.days_since_last_event, m.csm, m.is_churned
FROM rfm_scores r JOIN int_customer_metrics m USING (customer_id)
