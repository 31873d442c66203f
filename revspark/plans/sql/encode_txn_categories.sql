WITH fit AS (SELECT * FROM card_txns WHERE "timestamp" < TIMESTAMP '2024-12-01'),
cat AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
        FROM (SELECT DISTINCT coalesce(CAST(merchant_category AS VARCHAR), 'None') AS v FROM fit)),
cty AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
        FROM (SELECT DISTINCT coalesce(CAST(merchant_country AS VARCHAR), 'None') AS v FROM fit))
SELECT c.transaction_id, coalesce(cat.code, 0) AS merchant_category_enc, coalesce(cty.code, 0) AS merchant_country_enc
FROM card_txns c
LEFT JOIN cat ON cat.v = coalesce(CAST(c.merchant_category AS VARCHAR), 'None')
LEFT JOIN cty ON cty.v = coalesce(CAST(c.merchant_country AS VARCHAR), 'None')
