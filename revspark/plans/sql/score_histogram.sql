WITH b AS (SELECT model_version, CAST(least(floor(CAST(fraud_score AS DECIMAL(12,6)) * 40), 39) AS INTEGER) AS bin FROM scored_log),
grid AS (SELECT DISTINCT model_version, CAST(i AS INTEGER) AS bin FROM scored_log, range(0, 40) t(i))
SELECT g.model_version, g.bin, g.bin / 40.0 AS lower, (g.bin + 1) / 40.0 AS upper, CAST(count(b.bin) AS BIGINT) AS count
FROM grid g LEFT JOIN b ON b.model_version = g.model_version AND b.bin = g.bin
GROUP BY g.model_version, g.bin
