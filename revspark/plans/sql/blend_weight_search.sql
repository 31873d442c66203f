WITH s1 AS (SELECT transaction_id, fraud_score AS s1, label FROM scored_log WHERE model_version = 'fraud-ens-v1'),
s2 AS (SELECT transaction_id, fraud_score AS s2 FROM scored_log WHERE model_version = 'fraud-ens-v2'),
w AS (SELECT round(0.30 + 0.05 * i, 2)::DOUBLE AS weight FROM range(0, 9) t(i)),
b AS (SELECT w.weight, s1.label, w.weight * s1.s1 + (1 - w.weight) * s2.s2 AS score FROM s1 JOIN s2 USING (transaction_id) CROSS JOIN w),
g AS (SELECT weight, score, sum(label) AS pos, count(*) - sum(label) AS neg FROM b GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER x AS tp, sum(neg) OVER x AS fp FROM g WINDOW x AS (PARTITION BY weight ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
a AS (SELECT weight, CAST(sum(pos + neg) AS BIGINT) AS "rows", CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS avg_precision FROM c GROUP BY 1)
SELECT weight, "rows", avg_precision, row_number() OVER (ORDER BY avg_precision DESC NULLS LAST, weight ASC) = 1 AS is_best FROM a
