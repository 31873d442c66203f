SELECT l.series_key, CAST(l.d AS VARCHAR) || 'd' AS horizon,
    sign(l.forecast) * floor(abs(l.forecast) + 0.5) AS forecast,
    sign(l.lower_bound) * floor(abs(l.lower_bound) + 0.5) AS lower,
    sign(l.upper_bound) * floor(abs(l.upper_bound) + 0.5) AS upper,
    sign(s.scenario_optimistic) * floor(abs(s.scenario_optimistic) + 0.5) AS optimistic,
    sign(s.scenario_pessimistic) * floor(abs(s.scenario_pessimistic) + 0.5) AS pessimistic,
    sign(100.0 * (l.forecast - l.last) / greatest(l.last, 1.0)) * floor(abs(100.0 * (l.forecast - l.last) / greatest(l.last, 1.0)) * 10 + 0.5) / 10 AS pct_change,
    l.last AS last_actual_mrr
FROM linear_daily l LEFT JOIN scenario_daily s USING (series_key, ds)
WHERE l.d IN (30, 60, 90)
