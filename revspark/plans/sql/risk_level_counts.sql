WITH l AS (SELECT * FROM (VALUES ('LOW'), ('MEDIUM'), ('HIGH'), ('CRITICAL')) t(risk_level)),
s AS (SELECT model_version, CASE WHEN fraud_score < 0.3 THEN 'LOW' WHEN fraud_score < 0.5 THEN 'MEDIUM'
                                  WHEN fraud_score < 0.8 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level FROM scored_log)
SELECT v.model_version, l.risk_level, CAST(count(s.risk_level) AS BIGINT) AS count
FROM (SELECT DISTINCT model_version FROM scored_log) v CROSS JOIN l
LEFT JOIN s ON s.model_version = v.model_version AND s.risk_level = l.risk_level
GROUP BY 1, 2
