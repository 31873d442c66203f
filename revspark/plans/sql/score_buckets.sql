WITH b AS (SELECT * FROM (VALUES (0.1), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9), (1.0)) t(le))
SELECT v.model_version, CAST(b.le AS DOUBLE) AS le,
    (SELECT count(*) FROM scored_log s WHERE s.model_version = v.model_version AND s.fraud_score <= CAST(b.le AS DOUBLE)) AS cumulative_count
FROM (SELECT DISTINCT model_version FROM scored_log) v CROSS JOIN b
UNION ALL
SELECT model_version, CAST('inf' AS DOUBLE), count(*) FROM scored_log GROUP BY 1
