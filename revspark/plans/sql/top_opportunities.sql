SELECT CAST(row_number() OVER (ORDER BY mrr DESC NULLS LAST, rfm_score ASC, customer_id ASC) AS INTEGER) AS rank,
    customer_id, company_name, plan_name, mrr, ltv, rfm_segment, rfm_score, health_score, days_since_last_event, csm
FROM rfm_profile
WHERE rfm_segment IN ('At Risk', 'Can''t Lose Them', 'Needs Attention', 'Hibernating')
ORDER BY mrr DESC NULLS LAST, rfm_score ASC, customer_id ASC
LIMIT 20
