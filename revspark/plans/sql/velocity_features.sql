WITH t AS (SELECT *, CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS sec FROM card_txns),
w AS (
    SELECT transaction_id, user_id, "timestamp", amount,
        count(*) OVER w1 AS c1, count(*) OVER w6 AS c6, count(*) OVER w24 AS c24, count(*) OVER w7 AS c7,
        sum(amount) OVER w1 AS s1, sum(amount) OVER w6 AS s6, sum(amount) OVER w24 AS s24, sum(amount) OVER w7 AS s7,
        max(amount) OVER w24 AS m24, max(amount) OVER w7 AS m7, stddev_pop(amount) OVER w7 AS sd7,
        sum(CASE WHEN is_online THEN 1 ELSE 0 END) OVER w1 AS o1, sum(CASE WHEN is_online THEN 1 ELSE 0 END) OVER w24 AS o24,
        count(DISTINCT merchant_id) OVER w24 AS u24, count(DISTINCT merchant_id) OVER w7 AS u7
    FROM t
    WINDOW w1 AS (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
           w6 AS (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 21600 PRECEDING AND 1 PRECEDING),
           w24 AS (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
           w7 AS (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
)
SELECT transaction_id, user_id, "timestamp",
    CAST(c1 AS DOUBLE) AS txn_count_1h, CAST(c6 AS DOUBLE) AS txn_count_6h, CAST(c24 AS DOUBLE) AS txn_count_24h, CAST(c7 AS DOUBLE) AS txn_count_7d,
    coalesce(s1, 0.0) AS amt_sum_1h, coalesce(s6, 0.0) AS amt_sum_6h, coalesce(s24, 0.0) AS amt_sum_24h, coalesce(s7, 0.0) AS amt_sum_7d,
    CASE WHEN c1 > 0 THEN s1 / c1 ELSE 0.0 END AS amt_mean_1h,
    CASE WHEN c24 > 0 THEN s24 / c24 ELSE 0.0 END AS amt_mean_24h,
    CASE WHEN c7 > 0 THEN s7 / c7 ELSE 0.0 END AS amt_mean_7d,
    coalesce(m24, 0.0) AS amt_max_24h, coalesce(m7, 0.0) AS amt_max_7d,
    CASE WHEN c7 > 1 THEN sd7 ELSE 0.0 END AS amt_std_7d,
    CAST(coalesce(o1, 0) AS DOUBLE) AS online_count_1h, CAST(coalesce(o24, 0) AS DOUBLE) AS online_count_24h,
    CAST(u24 AS DOUBLE) AS unique_merchants_24h, CAST(u7 AS DOUBLE) AS unique_merchants_7d
FROM w
