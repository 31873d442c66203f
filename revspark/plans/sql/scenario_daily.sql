WITH q AS (
    SELECT series_key, 1 + quantile_cont(r, 0.75) * 3 / 12 AS opt_mult, 1 + quantile_cont(r, 0.25) * 3 / 12 AS pes_mult
    FROM growth_rates WHERE r IS NOT NULL GROUP BY 1
)
SELECT l.series_key, l.ds, l.d,
    l.forecast * (1 + (opt_mult - 1) * (l.d - 1) / 89.0) AS scenario_optimistic,
    greatest(0.0, l.forecast * (1 + (pes_mult - 1) * (l.d - 1) / 89.0)) AS scenario_pessimistic,
    opt_mult, pes_mult
FROM linear_daily l JOIN q USING (series_key)
