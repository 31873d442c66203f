"""The smoothing forecast on series whose future is known, and against a plain recursion."""

import datetime as dt

import numpy as np
import pytest

from revspark.plans import forecast

PATTERN = np.array([0, 40, -30, 5, 60, -45, 10, 0, 25, -20, -70, 25], float)


def table(spark, values, key="total"):
    months = [dt.date(2021 + k // 12, k % 12 + 1, 1) for k in range(len(values))]
    return spark.createDataFrame([(key, m, float(v)) for m, v in zip(months, values)], "series_key string, month date, value double")


@pytest.mark.parametrize("n", [24, 31, 48])
def test_line_with_yearly_pattern_is_continued(spark, n):
    at = np.arange(n + 3)
    values = 1000 + 12.5 * at + PATTERN[at % 12]
    found = forecast.forecast_ets(table(spark, values[:n])).orderBy("step").toPandas()
    np.testing.assert_allclose(found.forecast, values[n:], rtol=1e-3)
    daily = forecast.forecast_ets_daily(table(spark, values[:n])).orderBy("ds").toPandas()
    assert len(daily) == 90 and (daily.lower_bound <= daily.forecast + 1e-6).all() and (daily.forecast <= daily.upper_bound + 1e-6).all()
    ends = daily[daily.ds.map(lambda day: (day + dt.timedelta(days=1)).day == 1)]
    assert len(ends) >= 2
    np.testing.assert_allclose(ends.forecast, values[n : n + len(ends)], rtol=1e-3)


@pytest.mark.parametrize("season", [0, 12])
def test_errors_equal_the_plain_recursion(season):
    rng = np.random.default_rng(2)
    y, (a, b, g) = rng.normal(100, 20, 40), (0.3, 0.6, 0.4)
    start = rng.normal(50, 10, 2 + season)
    level, trend, months, expected = start[0], start[1], list(start[2:]) or [0.0] * 40, []
    for t, value in enumerate(y):
        own = months[t]
        expected.append(value - level - trend - own)
        new = a * (value - own) + (1 - a) * (level + trend)
        trend = b * (new - level) + (1 - b) * trend
        level = new
        months.append(g * (value - level) + (1 - g) * own if season else 0.0)
    errors, _ = forecast.smoothing_errors(y, np.array([[a, b, g]]), season)
    np.testing.assert_allclose(errors[0] @ [*start, 1], expected)


def test_no_weights_and_starts_do_better(spark):
    """Random weights with random changes of the best start values never give smaller errors."""
    rng = np.random.default_rng(4)
    y = np.cumsum(rng.normal(3, 5, 36)) + PATTERN[np.arange(36) % 12] + 500
    _, errors = forecast.fit_smoothing(y, 12, 3)
    tried, _ = forecast.smoothing_errors(y, rng.random((400, 3)), 12)
    start = -np.linalg.pinv(tried[..., :-1]) @ tried[..., -1:]
    left = tried[..., :-1] @ start + tried[..., -1:]
    assert (errors**2).sum() <= (left**2).sum(axis=(1, 2)).min() * 1.001


def test_short_series(spark):
    line = 200 + 7.0 * np.arange(20)
    found = forecast.forecast_ets(table(spark, line[:15])).orderBy("step").toPandas()
    np.testing.assert_allclose(found.forecast, line[15:18], rtol=1e-6)
    assert set(found.method) == {"holt_linear"}
    assert forecast.forecast_ets_daily(table(spark, line[:11])).count() == 0


@pytest.mark.parametrize("n", [10, 30])
def test_published_forecast_has_days_and_summary(spark, n):
    found = forecast.revenue_forecast(table(spark, 1000 + 10.0 * np.arange(n))).toPandas()
    summary = found[found.row_type == "summary"].set_index("horizon")
    assert (found.row_type == "daily").sum() == 90 and list(summary.index.sort_values()) == ["30d", "60d", "90d"]
    days = found[found.row_type == "daily"].sort_values("ds").forecast.to_numpy()
    assert [summary.forecast[h] for h in ("30d", "60d", "90d")] == pytest.approx(days[[29, 59, 89]], abs=0.51)
    assert (summary.last_actual_mrr == 1000 + 10 * (n - 1)).all()
