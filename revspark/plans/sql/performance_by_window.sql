WITH d AS (SELECT *, CAST(txn_ts AS DATE) AS day FROM scored_log),
pairs AS (
    SELECT p.model_version, p.day,
        avg(CASE WHEN p.fraud_score > n.fraud_score THEN 1.0 WHEN p.fraud_score = n.fraud_score THEN 0.5 ELSE 0.0 END) AS roc_auc
    FROM d p JOIN d n ON p.model_version = n.model_version AND p.day = n.day AND p.label = 1 AND n.label = 0
    GROUP BY 1, 2
),
s AS (SELECT model_version, day, fraud_score, sum(label) AS pos, count(*) - sum(label) AS neg FROM d GROUP BY 1, 2, 3),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM s
      WINDOW w AS (PARTITION BY model_version, day ORDER BY fraud_score DESC ROWS UNBOUNDED PRECEDING)),
ap AS (SELECT model_version, day, CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS avg_precision FROM c GROUP BY 1, 2),
cm AS (
    SELECT model_version, day, count(*) AS "rows", CAST(sum(label) AS BIGINT) AS positives,
        count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE fraud_score >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (WHERE fraud_score < 0.5 AND label = 1) AS fn
    FROM d GROUP BY 1, 2
),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
                 CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM cm)
SELECT pr.model_version, pr.day, "rows", positives, pairs.roc_auc, ap.avg_precision, precision, recall,
    CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM pr LEFT JOIN pairs USING (model_version, day) LEFT JOIN ap USING (model_version, day)
