WITH g AS (
    SELECT series_key, count(*) AS n, avg(r) AS g, stddev_samp(value) AS s, arg_max(value, month) AS last
    FROM growth_rates GROUP BY 1 HAVING count(*) >= 2
)
SELECT series_key, CAST(k AS INTEGER) AS step, last * power(1 + g, k) AS forecast,
    last * power(1 + g, k) - 1.6448536269514722 * s AS lower, last * power(1 + g, k) + 1.6448536269514722 * s AS upper
FROM g, range(1, 4) r(k)
