WITH g AS (
    SELECT model_version, merchant_country, avg(CASE WHEN fraud_score >= 0.5 THEN 1.0 ELSE 0.0 END) AS flag_rate, count(*) AS count
    FROM scored_log WHERE merchant_country IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY model_version ORDER BY flag_rate DESC, count DESC, merchant_country) AS INTEGER) AS rank FROM g)
SELECT model_version, rank, merchant_country, flag_rate, count FROM r WHERE rank <= 10
