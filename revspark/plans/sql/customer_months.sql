SELECT d.month, s.customer_id, s.subscription_id, s.plan_name, s.mrr
FROM calendar_months d JOIN stg_subscriptions s
  ON d.month >= s.start_date AND d.month < coalesce(s.end_date, DATE '2099-12-31')
WHERE s.mrr > 0
