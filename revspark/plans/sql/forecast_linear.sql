SELECT series_key, ds, forecast, lower_bound, upper_bound, horizon FROM linear_daily
