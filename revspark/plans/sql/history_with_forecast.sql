SELECT series_key, month AS ds, value AS actual_mrr, CAST(NULL AS DOUBLE) AS forecast, CAST(NULL AS DOUBLE) AS lower_bound,
    CAST(NULL AS DOUBLE) AS upper_bound, CAST(NULL AS VARCHAR) AS horizon
FROM mrr_series WHERE series_key IN (SELECT DISTINCT series_key FROM linear_daily)
UNION ALL
SELECT series_key, ds, NULL, forecast, lower_bound, upper_bound, horizon FROM linear_daily
