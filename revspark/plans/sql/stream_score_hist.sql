WITH w AS (
    SELECT date_trunc('minute', scored_at) - to_minutes(CAST(k AS BIGINT)) AS window_start, model_version,
           CAST(greatest(ceil(CAST(fraud_score AS DECIMAL(12,6)) * 10), 1) / 10.0 AS DOUBLE) AS le
    FROM distinct_scores, range(0, 5) r(k)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, model_version, le, count(*) AS count
FROM w GROUP BY 1, 2, 3, 4
