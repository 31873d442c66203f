WITH
sb AS (
    SELECT v.model_version, 'fraud_score' AS metric, CAST(b.le AS DOUBLE) AS le,
        (SELECT count(*) FROM scored_log s WHERE s.model_version = v.model_version AND s.fraud_score <= CAST(b.le AS DOUBLE)) AS cum
    FROM (SELECT DISTINCT model_version FROM scored_log) v
    CROSS JOIN (VALUES (0.1), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9), (1.0)) b(le)
    UNION ALL
    SELECT model_version, 'fraud_score', CAST('inf' AS DOUBLE), count(*) FROM scored_log GROUP BY 1
),
logd AS (SELECT DISTINCT * FROM score_log),
lb AS (
    SELECT v.model_version, 'latency_seconds' AS metric, CAST(b.le AS DOUBLE) AS le,
        (SELECT count(*) FROM logd s WHERE s.model_version = v.model_version AND s.latency_ms / 1000.0 <= CAST(b.le AS DOUBLE)) AS cum
    FROM (SELECT DISTINCT model_version FROM logd) v
    CROSS JOIN (VALUES (0.001), (0.005), (0.01), (0.05), (0.1), (0.5), (1.0)) b(le)
    UNION ALL
    SELECT model_version, 'latency_seconds', CAST('inf' AS DOUBLE), count(*) FROM logd GROUP BY 1
),
b AS (SELECT * FROM sb UNION ALL SELECT * FROM lb),
w AS (
    SELECT *, coalesce(lag(le) OVER p, 0.0) AS lower, coalesce(lag(cum) OVER p, 0) AS below,
        max(cum) OVER (PARTITION BY model_version, metric) AS total,
        max(CASE WHEN isinf(le) THEN NULL ELSE le END) OVER (PARTITION BY model_version, metric) AS maxb
    FROM b WINDOW p AS (PARTITION BY model_version, metric ORDER BY le)
),
c AS (
    SELECT w.*, q.quantile, q.quantile * total AS rnk
    FROM w CROSS JOIN (VALUES (0.5), (0.95), (0.99)) q(quantile)
    WHERE total > 0 AND cum >= q.quantile * total
),
f AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY model_version, metric, quantile ORDER BY le) AS rn FROM c) WHERE rn = 1)
SELECT model_version, metric, CAST(quantile AS DOUBLE) AS quantile,
    CASE WHEN isinf(le) THEN maxb
         ELSE lower + (le - lower) * CASE WHEN cum > below THEN (rnk - below) / (cum - below) ELSE 0.0 END END AS value
FROM f
