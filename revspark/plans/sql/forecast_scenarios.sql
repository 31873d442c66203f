SELECT series_key, ds, scenario_optimistic, scenario_pessimistic, opt_mult, pes_mult FROM scenario_daily
