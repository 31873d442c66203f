SELECT series_key, month, value, (value - lag(value) OVER w) / lag(value) OVER w AS r
FROM mrr_series WINDOW w AS (PARTITION BY series_key ORDER BY month)
