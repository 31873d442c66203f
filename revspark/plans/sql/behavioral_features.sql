SELECT v.transaction_id,
    CASE WHEN v.amt_std_7d > 0 THEN (v.amount - v.amt_mean_7d) / v.amt_std_7d ELSE 0.0 END AS amt_zscore_7d,
    CASE WHEN v.amt_mean_24h > 0 THEN v.amount / v.amt_mean_24h ELSE v.amount END AS amt_ratio_24h,
    CASE WHEN v.txn_count_24h > 0 THEN v.txn_count_1h / (v.txn_count_24h / 24 + 0.000001) ELSE v.txn_count_1h END AS burst_ratio_1h,
    CASE WHEN v.credit_limit > 0 THEN v.amt_sum_24h / v.credit_limit ELSE 0.0 END AS credit_utilization_24h,
    CASE WHEN v.txn_count_7d = 0 THEN 1 ELSE 0 END AS is_new_device,
    CASE WHEN v.txn_count_1h >= 5 THEN 1 ELSE 0 END AS time_pressure_flag
FROM velocity_rows v
