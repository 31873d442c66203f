WITH t AS (SELECT * FROM (VALUES (0.3), (0.4), (0.5), (0.6), (0.7), (0.8)) v(threshold)),
x AS (
    SELECT s.model_version, CAST(t.threshold AS DOUBLE) AS threshold,
        count(*) FILTER (WHERE s.fraud_score >= CAST(t.threshold AS DOUBLE) AND s.label = 1) AS tp,
        count(*) FILTER (WHERE s.fraud_score >= CAST(t.threshold AS DOUBLE) AND s.label = 0) AS fp,
        count(*) FILTER (WHERE s.label = 1) AS total_fraud
    FROM scored_log s CROSS JOIN t GROUP BY 1, 2
),
p AS (SELECT *, tp / greatest(1, tp + fp) AS precision, tp / greatest(1, total_fraud) AS recall FROM x)
SELECT model_version, threshold, precision, recall, 2 * precision * recall / greatest(0.000000001, precision + recall) AS f1,
    tp AS caught, total_fraud
FROM p
