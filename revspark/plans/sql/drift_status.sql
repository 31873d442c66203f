WITH latest AS (
    SELECT DISTINCT check_id, checked_at, drift_detected, drift_share, n_reference, n_current, columns_checked
    FROM drift_history ORDER BY checked_at DESC, check_id DESC LIMIT 1
)
SELECT (SELECT count(*) FROM drift_checks) AS check_count, l.*,
    coalesce(s.count, 0) AS score_count, s.mean AS score_mean, s.p95 AS score_p95, coalesce(s.fraud_rate, 0) AS fraud_rate
FROM (SELECT 1) LEFT JOIN latest l ON true LEFT JOIN score_stats s ON s.model_version = 'fraud-ens-v1'
