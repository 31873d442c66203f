SELECT customer_id, plan_name, billing_cycle, mrr, arr, sub_is_active, sub_start_date FROM (
    SELECT customer_id, plan_name, billing_cycle, mrr, arr, is_active AS sub_is_active, start_date AS sub_start_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, subscription_id DESC) AS rn
    FROM stg_subscriptions) WHERE rn = 1
