"""Monthly MRR forecasting for many series at once.

Series come from the revenue-summary mart as (series_key, month, value): 'total' is total MRR and each plan
name is that plan's MRR. Every method is computed per key in parallel:

* linear trend: native regression aggregates (``regr_slope``/``regr_intercept``/``regr_sxx``/``regr_syy``),
  then a daily path interpolated between month-end anchors;
* compound-growth fallback and growth-quartile scenarios: native aggregates over month-on-month growth;
* additive exponential smoothing with level, trend and a season of 12 months for series with at least 24 months, level and trend
  for 12 to 23 months. For given smoothing weights the one-step errors are linear in the start values, so least squares gives the
  best start and only the weights are searched. One group of ``applyInPandas`` is one series' monthly history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspark.functions.columns import round_half_away
from revspark.plans import warehouse

Z90 = 1.6448536269514722  # two-sided 90% normal quantile
HORIZON_DAYS = 90
HORIZONS = [30, 60, 90]
SEASON = 12


def mrr_series(summary: DataFrame) -> DataFrame:
    """(series_key, month, value): total MRR and each plan's MRR, months ascending, null and <= 0 dropped."""
    items = [F.struct(F.lit("total").alias("series_key"), F.col("total_mrr").alias("value"))] + [
        F.struct(F.lit(p).alias("series_key"), F.col(f"{p.lower()}_mrr").alias("value")) for p in warehouse.PLANS
    ]
    return summary.select("month", F.explode(F.array(*items)).alias("s")).select(
        "s.series_key", "month", "s.value"
    ).where(F.col("value").isNotNull() & (F.col("value") > 0))


def _indexed(series: DataFrame) -> DataFrame:
    # One window partition per series: its months only.
    w = Window.partitionBy("series_key").orderBy("month")
    return series.withColumn("x", (F.row_number().over(w) - 1).cast("double"))


def linear_fit(series: DataFrame, min_points: int = 3) -> DataFrame:
    """Per key: n, slope b, intercept a, slope standard error se, last_date, last."""
    g = _indexed(series).groupBy("series_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("value", "x").alias("b"),
        F.regr_intercept("value", "x").alias("a"),
        F.regr_sxx("value", "x").alias("sxx"),
        F.regr_syy("value", "x").alias("syy"),
        F.max_by("month", "x").alias("last_date"),
        F.max_by("value", "x").alias("last"),
    ).where(F.col("n") >= min_points)
    sse = F.greatest(F.col("syy") - F.col("b") * F.col("b") * F.col("sxx"), F.lit(0.0))
    return g.withColumn("se", F.sqrt(sse / (F.col("n") - 2) / F.col("sxx")))


def _anchor_path(fit: DataFrame, values: dict[str, list[F.Column]]) -> DataFrame:
    """Daily rows d = 1..90 after last_date, each value linear in time between anchors
    (last_date → last, then the month ends of last_date's month and the next two), constant after the last."""
    ends = [F.last_day(F.add_months(F.col("last_date"), k)) for k in range(3)]
    days = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))).alias("d"))
    ds = F.date_add(F.col("last_date"), F.col("d"))
    anchors_t = [F.col("last_date")] + ends
    out = days.select("*", ds.alias("ds"))
    cols = []
    for name, seq in values.items():
        pts = [F.col("last")] + seq
        expr = pts[-1]
        for i in range(len(anchors_t) - 2, -1, -1):
            t0, t1 = anchors_t[i], anchors_t[i + 1]
            frac = F.datediff(F.col("ds"), t0) / F.datediff(t1, t0)
            seg = pts[i] + (pts[i + 1] - pts[i]) * frac
            expr = F.when(F.col("ds") <= t1, seg).otherwise(expr)
        cols.append(expr.alias(name))
    horizon = F.when(F.col("d") <= 30, "30d").when(F.col("d") <= 60, "60d").otherwise("90d")
    return out.select("series_key", "ds", "d", "last_date", "last", *cols, horizon.alias("horizon"))


def forecast_linear(series: DataFrame) -> DataFrame:
    fit = linear_fit(series)
    n = F.col("n")
    f, lo, hi = [], [], []
    for k in range(3):
        x = n + k
        fk = F.col("a") + F.col("b") * x
        h = Z90 * F.col("se") * F.sqrt(1 + 1 / n + (x - n / 2) ** 2 / (n ** 3 / 12))
        f.append(fk)
        lo.append(F.greatest(fk - h, F.lit(0.0)))
        hi.append(fk + h)
    return _anchor_path(fit, {"forecast": f, "lower_bound": lo, "upper_bound": hi})


def _growth(series: DataFrame) -> DataFrame:
    # One window partition per series: its months only.
    w = Window.partitionBy("series_key").orderBy("month")
    prev = F.lag("value").over(w)
    return series.withColumn("r", (F.col("value") - prev) / prev)


def forecast_naive(series: DataFrame, steps: int = 3) -> DataFrame:
    g = _growth(series).groupBy("series_key").agg(
        F.count(F.lit(1)).alias("n"), F.avg("r").alias("g"), F.stddev_samp("value").alias("s"),
        F.max_by("value", "month").alias("last"),
    ).where(F.col("n") >= 2)
    k = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    rows = g.select("*", k)
    fc = F.col("last") * F.pow(1 + F.col("g"), F.col("step"))
    return rows.select(
        "series_key", F.col("step").cast("int"), fc.alias("forecast"),
        (fc - Z90 * F.col("s")).alias("lower"), (fc + Z90 * F.col("s")).alias("upper"),
    )


def scenario_multipliers(series: DataFrame, months: int = 3) -> DataFrame:
    q = _growth(series).where(F.col("r").isNotNull()).groupBy("series_key").agg(
        F.percentile("r", 0.75).alias("q75"), F.percentile("r", 0.25).alias("q25")
    )
    return q.select(
        "series_key", (1 + F.col("q75") * months / 12).alias("opt_mult"), (1 + F.col("q25") * months / 12).alias("pes_mult")
    )


def forecast_scenarios(series: DataFrame, linear: DataFrame | None = None) -> DataFrame:
    linear = forecast_linear(series) if linear is None else linear
    m = scenario_multipliers(series)
    step = (F.col("d") - 1) / (HORIZON_DAYS - 1)
    return linear.join(m, "series_key").select(
        "series_key", "ds",
        (F.col("forecast") * (1 + (F.col("opt_mult") - 1) * step)).alias("scenario_optimistic"),
        F.greatest(F.lit(0.0), F.col("forecast") * (1 + (F.col("pes_mult") - 1) * step)).alias("scenario_pessimistic"),
        "opt_mult", "pes_mult",
    )


def forecast_horizons(linear: DataFrame, scenarios: DataFrame) -> DataFrame:
    j = linear.join(scenarios, ["series_key", "ds"], "left")
    rows = j.where(F.col("d").isin(HORIZONS))
    return rows.select(
        "series_key",
        F.concat(F.col("d").cast("string"), F.lit("d")).alias("horizon"),
        round_half_away("forecast", 0).alias("forecast"),
        round_half_away("lower_bound", 0).alias("lower"),
        round_half_away("upper_bound", 0).alias("upper"),
        round_half_away("scenario_optimistic", 0).alias("optimistic"),
        round_half_away("scenario_pessimistic", 0).alias("pessimistic"),
        round_half_away(100.0 * (F.col("forecast") - F.col("last")) / F.greatest(F.col("last"), F.lit(1.0)), 1).alias("pct_change"),
        F.col("last").alias("last_actual_mrr"),
    )


def history_with_forecast(series: DataFrame, linear: DataFrame) -> DataFrame:
    keys = linear.select("series_key").distinct()
    hist = series.join(keys, "series_key", "left_semi").select(
        "series_key", F.col("month").alias("ds"), F.col("value").alias("actual_mrr")
    )
    fc = linear.select("series_key", "ds", "forecast", "lower_bound", "upper_bound", "horizon")
    return hist.unionByName(fc, allowMissingColumns=True).select(
        "series_key", "ds", "actual_mrr", "forecast", "lower_bound", "upper_bound", "horizon"
    )


# ------------------------------------------------------------------ exponential smoothing (per series)

ETS_SCHEMA = "series_key string, step int, month date, forecast double, lower double, upper double, method string"


def smoothing_errors(y: np.ndarray, weights: np.ndarray, season: int) -> tuple[np.ndarray, np.ndarray]:
    """One-step errors and final states of additive smoothing for several sets of weights (level, trend, season).

    The states are level, trend and, with a ``season``, its months in the order of their next use. As errors and states are linear in the start
    states, the last axis holds a factor for each start state and a constant.
    """
    size = 2 + season
    state = np.tile(np.eye(size, size + 1), (len(weights), 1, 1))
    errors = np.empty((len(weights), len(y), size + 1))
    of_level, of_trend, of_season = weights.T[:, :, None]
    for t, value in enumerate(y):
        expected = state[:, 0] + state[:, 1] + (state[:, 2] if season else 0)
        error = -expected
        error[:, -1] += value
        errors[:, t] = error
        state[:, 0] += state[:, 1] + of_level * error
        state[:, 1] += of_level * of_trend * error
        if season:
            state[:, 2] += of_season * (1 - of_level) * error
            state[:, 2:] = np.roll(state[:, 2:], -1, axis=1)
    return errors, state


def fit_smoothing(y: np.ndarray, season: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of the next steps and the one-step errors, with the start states and weights in [0, 1] of least squared error."""
    used = 3 if season else 2

    def attempt(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        errors, states = smoothing_errors(y, weights, season)
        start = -np.linalg.pinv(errors[..., :-1]) @ errors[..., -1:]
        left = (errors[..., :-1] @ start + errors[..., -1:])[..., 0]
        k = int((left**2).sum(axis=1).argmin())
        return float((left[k] ** 2).sum()), weights[k], left[k], (states[k, :, :-1] @ start[k])[:, 0] + states[k, :, -1]

    def grid(values: np.ndarray) -> np.ndarray:
        points = np.stack(np.meshgrid(*[values] * used, indexing="ij"), axis=-1).reshape(-1, used)
        return np.pad(points, ((0, 0), (0, 3 - used)))

    best, reach = attempt(grid(np.linspace(0, 1, 6))), 0.1
    while reach > 0.001:
        found = attempt(np.clip(best[1] + grid(np.array([-reach, 0, reach])), 0, 1))
        if found[0] < best[0] * (1 - 1e-6):
            best = found
        else:
            reach /= 2
    _, _, errors, state = best
    ahead = np.arange(1, steps + 1)
    return state[0] + ahead * state[1] + (state[2 + (ahead - 1) % season] if season else 0), errors


def _ets_one(pdf: pd.DataFrame, steps: int) -> pd.DataFrame:
    pdf = pdf.sort_values("month")
    y = pdf["value"].to_numpy(dtype="float64")
    if len(y) < SEASON:
        return pd.DataFrame(columns=["series_key", "step", "month", "forecast", "lower", "upper", "method"])
    seasonal = len(y) >= 2 * SEASON
    values, errors = fit_smoothing(y, SEASON if seasonal else 0, steps)
    values, ahead = values + errors.mean(), np.arange(1, steps + 1)
    half = Z90 * errors.std() * np.sqrt(ahead)
    last = pd.Timestamp(pdf["month"].iloc[-1])
    return pd.DataFrame({
        "series_key": pdf["series_key"].iloc[0], "step": ahead, "month": [(last + pd.DateOffset(months=int(h))).date() for h in ahead],
        "forecast": values, "lower": np.maximum(values - half, 0), "upper": values + half,
        "method": "holt_winters_additive" if seasonal else "holt_linear",
    })


def forecast_ets(series: DataFrame, steps: int = 3) -> DataFrame:
    """Smoothing forecast of each series of at least 12 months: level, trend and season from 24 months on, level and trend below.

    The mean one-step error is added to the forecasts; bounds are z·σ·√h from them, with σ the errors' standard deviation."""
    return series.groupBy("series_key").applyInPandas(lambda pdf: _ets_one(pdf, steps), ETS_SCHEMA)


def forecast_ets_daily(series: DataFrame) -> DataFrame:
    """Daily 90-day path of the smoothing forecast, between the same anchors as the linear one."""
    names = ["forecast", "lower", "upper"]
    steps = F.sort_array(F.collect_list(F.struct("step", *names)))
    months = forecast_ets(series).groupBy("series_key").agg(steps.alias("steps"))
    last = series.groupBy("series_key").agg(F.max("month").alias("last_date"), F.max_by("value", "month").alias("last"))
    fit = last.join(months, "series_key")
    anchors = {out: [F.col("steps")[k][name] for k in range(3)] for out, name in zip(["forecast", "lower_bound", "upper_bound"], names)}
    return _anchor_path(fit, anchors)


def revenue_forecast(series: DataFrame, key: str = "total") -> DataFrame:
    """The published forecast of one series: 90 daily rows with bounds and scenarios, and a summary row for 30, 60 and 90 days.

    From 24 months on the path comes from the smoothing forecast, for shorter histories from the linear trend. ``row_type`` tells the rows
    apart; summary rows are rounded and also hold the change from the last actual month in percent.
    """
    s = series.where(F.col("series_key") == key)
    daily = forecast_ets_daily(s) if s.count() >= 2 * SEASON else forecast_linear(s)
    scenarios = forecast_scenarios(s, daily)
    columns = ["forecast", "lower_bound", "upper_bound", "scenario_optimistic", "scenario_pessimistic"]
    days = daily.join(scenarios, ["series_key", "ds"], "left").select("series_key", "ds", *columns, "horizon", F.lit("daily").alias("row_type"))
    short = ["forecast", "lower", "upper", "optimistic", "pessimistic"]
    summary = forecast_horizons(daily, scenarios).select(
        "series_key", *[F.col(old).alias(new) for old, new in zip(short, columns)], "horizon", F.lit("summary").alias("row_type"), "pct_change",
        "last_actual_mrr",
    )
    return days.unionByName(summary, allowMissingColumns=True)


# ------------------------------------------------------------------------------------------- jobs


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return mrr_series(warehouse.mart_revenue_summary_job(spark, base_dir))


def mrr_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly MRR series the forecasts fit: total and per plan, positive values only."""
    return _series(spark, base_dir)


def forecast_linear_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_linear(_series(spark, base_dir)).select(
        "series_key", "ds", "forecast", "lower_bound", "upper_bound", "horizon"
    )


def forecast_naive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_naive(_series(spark, base_dir))


def forecast_scenarios_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_scenarios(_series(spark, base_dir))


def forecast_horizons_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _series(spark, base_dir)
    linear = forecast_linear(s)
    return forecast_horizons(linear, forecast_scenarios(s, linear))


def history_with_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _series(spark, base_dir)
    return history_with_forecast(s, forecast_linear(s))


def forecast_ets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_ets(_series(spark, base_dir))


def forecast_ets_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_ets_daily(_series(spark, base_dir)).select("series_key", "ds", "forecast", "lower_bound", "upper_bound", "horizon")


def revenue_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_forecast(_series(spark, base_dir))
