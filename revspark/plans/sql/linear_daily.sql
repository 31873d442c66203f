WITH x AS (SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY month) - 1 AS x FROM mrr_series),
f AS (
    SELECT series_key, count(*) AS n, regr_slope(value, x) AS b, regr_intercept(value, x) AS a,
        regr_sxx(value, x) AS sxx, regr_syy(value, x) AS syy, max(month) AS last_date, arg_max(value, month) AS last
    FROM x GROUP BY 1 HAVING count(*) >= 3
),
p AS (SELECT *, sqrt(greatest(syy - b * b * sxx, 0) / (n - 2) / sxx) AS se FROM f),
k AS (
    SELECT p.series_key, CAST(last_day(p.last_date + to_months(CAST(k AS INTEGER))) AS DATE) AS t, a + b * (n + k) AS fk,
        1.6448536269514722 * se * sqrt(1 + 1 / n + power(n + k - n / 2, 2) / (power(n, 3) / 12)) AS h
    FROM p, range(0, 3) r(k)
),
anchors AS (
    SELECT series_key, last_date AS t, last AS fv, last AS lv, last AS uv FROM p
    UNION ALL SELECT series_key, t, fk, greatest(fk - h, 0), fk + h FROM k
),
days AS (SELECT p.series_key, p.last_date, p.last, CAST(d AS INTEGER) AS d, CAST(p.last_date + CAST(d AS INTEGER) AS DATE) AS ds FROM p, range(1, 91) r(d)),
j AS (
    SELECT days.*,
        (SELECT max(t) FROM anchors a WHERE a.series_key = days.series_key AND a.t <= days.ds) AS t0,
        (SELECT min(t) FROM anchors a WHERE a.series_key = days.series_key AND a.t > days.ds) AS t1
    FROM days
),
v AS (
    SELECT j.*, a0.fv AS f0, a0.lv AS l0, a0.uv AS u0, a1.fv AS f1, a1.lv AS l1, a1.uv AS u1
    FROM j JOIN anchors a0 ON a0.series_key = j.series_key AND a0.t = j.t0
    LEFT JOIN anchors a1 ON a1.series_key = j.series_key AND a1.t = j.t1
)
SELECT series_key, ds, d, last_date, last,
    CASE WHEN t1 IS NULL THEN f0 ELSE f0 + (f1 - f0) * date_diff('day', t0, ds) / date_diff('day', t0, t1) END AS forecast,
    CASE WHEN t1 IS NULL THEN l0 ELSE l0 + (l1 - l0) * date_diff('day', t0, ds) / date_diff('day', t0, t1) END AS lower_bound,
    CASE WHEN t1 IS NULL THEN u0 ELSE u0 + (u1 - u0) * date_diff('day', t0, ds) / date_diff('day', t0, t1) END AS upper_bound,
    CASE WHEN d <= 30 THEN '30d' WHEN d <= 60 THEN '60d' ELSE '90d' END AS horizon
FROM v
