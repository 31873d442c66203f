WITH d AS (SELECT model_version, max(CAST(scored_at AS DATE)) AS last_day FROM scored_log GROUP BY 1)
SELECT s.model_version, count(*) AS total, count(*) FILTER (WHERE fraud_score >= 0.5) AS frauds,
    100.0 * count(*) FILTER (WHERE fraud_score >= 0.5) / greatest(count(*), 1) AS fraud_rate_pct,
    count(*) FILTER (WHERE fraud_score >= 0.5 AND CAST(scored_at AS DATE) = d.last_day) AS alerts_today
FROM scored_log s JOIN d USING (model_version) GROUP BY s.model_version
