WITH pairs AS (
    SELECT p.model_version,
        avg(CASE WHEN p.fraud_score > n.fraud_score THEN 1.0 WHEN p.fraud_score = n.fraud_score THEN 0.5 ELSE 0.0 END) AS roc_auc
    FROM scored_log p JOIN scored_log n ON p.model_version = n.model_version AND p.label = 1 AND n.label = 0
    GROUP BY 1
),
s AS (SELECT model_version, fraud_score, sum(label) AS pos, count(*) - sum(label) AS neg FROM scored_log GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM s
      WINDOW w AS (PARTITION BY model_version ORDER BY fraud_score DESC ROWS UNBOUNDED PRECEDING)),
ap AS (SELECT model_version, sum(pos * tp / (tp + fp)) / sum(pos) AS avg_precision FROM c GROUP BY 1),
cm AS (
    SELECT model_version,
        count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (WHERE fraud_score < 0.5 AND label = 1) AS fn,
        count(*) FILTER (WHERE fraud_score < 0.5 AND label = 0) AS tn
    FROM scored_log GROUP BY 1
),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
                 CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM cm)
SELECT pr.model_version, pairs.roc_auc, ap.avg_precision,
    CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
    precision, recall, tn, fp, fn, tp, 0.5 AS threshold
FROM pr LEFT JOIN pairs USING (model_version) LEFT JOIN ap USING (model_version)
