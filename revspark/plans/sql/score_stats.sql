SELECT model_version, count(*) AS count,
    sign(avg(fraud_score)) * floor(abs(avg(fraud_score)) * 10000 + 0.5) / 10000 AS mean,
    sign(quantile_cont(fraud_score, 0.95)) * floor(abs(quantile_cont(fraud_score, 0.95)) * 10000 + 0.5) / 10000 AS p95,
    sign(count(*) FILTER (WHERE fraud_score >= 0.5) / greatest(count(*), 1))
      * floor(abs(count(*) FILTER (WHERE fraud_score >= 0.5) / greatest(count(*), 1)) * 10000 + 0.5) / 10000 AS fraud_rate
FROM scored_log GROUP BY 1
