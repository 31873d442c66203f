WITH k AS (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY scored_at DESC, transaction_id DESC) AS rk FROM scored_log
),
kept AS (SELECT * FROM k WHERE rk <= 200)
SELECT model_version,
    CAST(row_number() OVER (PARTITION BY model_version ORDER BY scored_at, transaction_id) - 1 AS INTEGER) AS idx,
    transaction_id, scored_at, fraud_score AS score,
    avg(fraud_score) OVER (PARTITION BY model_version ORDER BY scored_at, transaction_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM kept
