WITH t AS (SELECT *, CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS sec FROM card_txns),
w AS (
    SELECT t.*, count(*) OVER w1 AS c1, count(*) OVER w24 AS c24, count(*) OVER w7 AS c7,
        sum(amount) OVER w24 AS s24, sum(amount) OVER w7 AS s7, stddev_pop(amount) OVER w7 AS sd7
    FROM t
    WINDOW w1 AS (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
           w24 AS (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
           w7 AS (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
)
SELECT transaction_id, amount, credit_limit,
    CAST(c1 AS DOUBLE) AS txn_count_1h, CAST(c24 AS DOUBLE) AS txn_count_24h, CAST(c7 AS DOUBLE) AS txn_count_7d,
    coalesce(s24, 0.0) AS amt_sum_24h,
    CASE WHEN c24 > 0 THEN s24 / c24 ELSE 0.0 END AS amt_mean_24h,
    CASE WHEN c7 > 0 THEN s7 / c7 ELSE 0.0 END AS amt_mean_7d,
    CASE WHEN c7 > 1 THEN sd7 ELSE 0.0 END AS amt_std_7d
FROM w
