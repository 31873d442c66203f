"""Laws of the jobs whose exact output is open (generated ids, seeded samples, fitted models), checked on the
bundled data and on small inputs built here."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from revspark.plans import forecast, fraud_features, warehouse
from revspark.sources.tables import read_table


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


REASONS = ["missing_user_id", "missing_merchant_id", "missing_merchant_category", "missing_merchant_country",
           "bad_amount", "bad_credit_limit", "bad_account_age"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_validation_laws(spark, dataset):
    b = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    raw = read_table(spark, b, "score_requests")
    v = fraud_features.validate_txns_job(spark, b).toPandas()
    assert len(v) == raw.count()
    assert (v.accepted == v.reject_reason.isna()).all()
    assert set(v.reject_reason.dropna()) <= set(REASONS)
    acc = v[v.accepted]
    assert acc.user_id.notna().all() and acc.merchant_country.notna().all()
    assert ((acc.amount > 0) & (acc.amount <= 1_000_000)).all()
    assert (acc.credit_limit > 0).all() and (acc.account_age_days >= 0).all()
    assert v.transaction_id.notna().all() and v.txn_ts.notna().all()
    assert v.user_home_country.notna().all() and v.is_online.notna().all()


def test_validation_rule_order(spark):
    # Made-up requests, each breaking rules in a known order.
    rows = [
        (None, None, "m", "c", "US", -1.0, None, None, None, None, None, None, None, None),
        ("t2", "u", "m", "c", None, 5.0, "2025-01-01T00:00:00.000001", None, None, None, 0.0, -3, None, None),
        ("t3", "u", "m", "c", "US", 5.0, "2025-01-01 00:00:00", True, "d", "GB", 0.0, None, None, None),
        ("t4", "u", "m", "c", "US", 1_000_000.0, "junk", None, None, None, None, -1, None, None),
        ("t5", "u", "m", "c", "US", 3.0, None, None, None, None, None, None, None, None),
    ]
    import datetime as dt

    from revspark.sources.tables import SCHEMAS

    rows = [r[:13] + (dt.datetime(2025, 1, 2),) for r in rows]
    df = spark.createDataFrame(rows, SCHEMAS["score_requests"])
    got = {r["transaction_id"]: r for r in fraud_features.validate_requests(df).collect()}
    generated = [r["reject_reason"] for k, r in got.items() if k.startswith("gen-")]
    assert generated == ["missing_user_id"]
    assert got["t2"]["reject_reason"] == "missing_merchant_country"
    assert got["t3"]["reject_reason"] == "bad_credit_limit"
    assert got["t4"]["reject_reason"] == "bad_account_age"
    assert got["t5"]["reject_reason"] is None and got["t5"]["credit_limit"] == 10000.0
    assert got["t5"]["account_age_days"] == 365 and got["t5"]["user_home_country"] == "US"
    assert got["t5"]["txn_ts"] == dt.datetime(2025, 1, 2)
    assert got["t3"]["txn_ts"] == dt.datetime(2025, 1, 1)


def test_online_features_are_neutral_and_complete(spark, base):
    o = fraud_features.online_features_job(spark, base).toPandas()
    v = fraud_features.validate_txns_job(spark, base).toPandas()
    assert len(o) == int(v.accepted.sum())
    assert (o.merchant_fraud_rate == 0).all() and (o.merchant_txn_count == 1).all()
    assert (o.device_user_count == 1).all() and (o.device_is_shared == 0).all()
    assert o.device_fingerprint.notna().all()
    assert o.drop(columns=["transaction_id", "device_fingerprint"]).notna().all().all()


def test_forecast_laws(spark, base):
    lin = forecast.forecast_linear_job(spark, base).toPandas()
    assert (lin.groupby("series_key").size() == 90).all()
    assert (lin.lower_bound <= lin.forecast + 1e-6).all() and (lin.forecast <= lin.upper_bound + 1e-6).all()
    assert (lin.lower_bound >= 0).all()
    sc = forecast.forecast_scenarios_job(spark, base).toPandas()
    assert (sc.scenario_optimistic + 1e-6 >= sc.scenario_pessimistic).all()
    ets = forecast.forecast_ets_job(spark, base).toPandas()
    assert set(ets.method) <= {"holt_winters_additive", "holt_linear"}
    assert (ets.lower <= ets.forecast).all() and (ets.forecast <= ets.upper).all()
    h = forecast.history_with_forecast_job(spark, base).toPandas()
    for k, g in h.groupby("series_key"):
        assert g[g.actual_mrr.notna()].ds.max() < g[g.forecast.notna()].ds.min()


def test_holt_winters_recovers_a_seasonal_series(spark):
    months = [f"20{20 + i // 12:02d}-{i % 12 + 1:02d}-01" for i in range(36)]
    vals = [1000 + 10 * i + 50 * math.sin(2 * math.pi * i / 12) for i in range(36)]
    df = spark.createDataFrame([("s", m, v) for m, v in zip(months, vals)], "series_key string, month string, value double")
    df = df.withColumn("month", F.to_date("month"))
    out = forecast.forecast_ets(df).toPandas().sort_values("step")
    expected = [1000 + 10 * (36 + h) + 50 * math.sin(2 * math.pi * (36 + h) / 12) for h in range(3)]
    assert out.method.iloc[0] == "holt_winters_additive"
    assert np.allclose(out.forecast.to_numpy(), expected, rtol=0.02)


def _made_up_rows(n, seed=0):
    """Random features with some missing values; the label depends on a product of two of them."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6))
    y = (x[:, 0] * x[:, 1] + x[:, 2] > 1).astype(float)
    x[rng.random(x.shape) < 0.02] = np.nan
    return x, y


def test_model_build_writes_every_model_and_reruns_identically(spark):
    import tempfile

    from revspark.sources.sinks import load_mart, stable_sample

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="revspark-warehouse-")
    first = {r["model"]: (r["layer"], r["row_count"]) for r in warehouse.build_models(spark, base, out).collect()}
    again = {r["model"]: (r["layer"], r["row_count"]) for r in warehouse.build_models(spark, base, out).collect()}
    assert first == again and len(first) == 9
    assert first["stg_customers"][1] == warehouse.stg_customers_job(spark, base).count()
    assert load_mart(spark, "mart_revenue_summary", out).count() == first["mart_revenue_summary"][1]
    s1 = stable_sample(load_mart(spark, "stg_transactions", out, "staging"), 50, "transaction_id").collect()
    s2 = stable_sample(load_mart(spark, "stg_transactions", out, "staging").repartition(3), 50, "transaction_id").collect()
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2)) and len(s1) == 50


def test_quantiles_from_cumulative_buckets(spark):
    from revspark.plans.score_monitoring import quantiles_from_buckets

    inf = float("inf")
    # Made-up counters: 10 rows up to 0.1, 30 up to 0.2, 40 up to 1.0 and 50 in total (10 above every bound).
    rows = [("v", "m", 0.1, 10), ("v", "m", 0.2, 30), ("v", "m", 1.0, 40), ("v", "m", inf, 50)]
    df = spark.createDataFrame(rows, "model_version string, metric string, le double, cumulative_count bigint")
    got = {r["quantile"]: r["value"] for r in quantiles_from_buckets(df).collect()}
    # median: rank 25 falls in (0.1, 0.2] with 10 below and 20 inside -> 0.1 + 0.1·15/20
    assert got[0.5] == pytest.approx(0.175)
    # 95th: rank 47.5 falls in the +Inf bucket -> the largest finite bound
    assert got[0.95] == pytest.approx(1.0) and got[0.99] == pytest.approx(1.0)


def test_column_drift_matches_brute_force(spark):
    from revspark.plans import drift

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = fraud_features.fraud_feature_table(read_table(spark, base, "card_txns"))
    got = {r["column"]: r["score"] for r in drift.column_drift(table).collect()}
    pdf = table.select("timestamp", *drift.NUMERIC, *drift.CATEGORICAL).toPandas()
    ref = pdf["timestamp"] < np.datetime64("2024-12-01")
    for c in drift.NUMERIC:
        a = pdf.loc[ref, c].dropna().to_numpy(dtype=float)
        b = pdf.loc[~ref, c].dropna().to_numpy(dtype=float)
        grid = np.unique(np.concatenate([a, b]))
        fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
        fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
        w1 = float(np.sum(np.abs(fa - fb)[:-1] * np.diff(grid)))
        sd = a.std()
        exp = w1 / sd if sd > 0 else (0.0 if w1 == 0 else float("inf"))
        assert got[c] == pytest.approx(exp, rel=1e-9, abs=1e-12), c
    for c in drift.CATEGORICAL:
        a = pdf.loc[ref, c].dropna().astype(str).value_counts(normalize=True)
        b = pdf.loc[~ref, c].dropna().astype(str).value_counts(normalize=True)
        keys = sorted(set(a.index) | set(b.index))
        p = np.array([a.get(k, 0.0) for k in keys])
        q = np.array([b.get(k, 0.0) for k in keys])
        m = (p + q) / 2
        def kl(x):
            return np.sum(np.where(x > 0, x * np.log(np.where(x > 0, x, 1) / m), 0.0))

        assert got[c] == pytest.approx(math.sqrt(0.5 * kl(p) + 0.5 * kl(q)), abs=1e-12), c


def test_csv_and_parquet_exports_round_trip(spark, base):
    import tempfile

    from revspark.sources.sinks import write_csv_and_parquet

    df = warehouse.stg_subscriptions_job(spark, base)
    out = tempfile.mkdtemp(prefix="revspark-export-")
    write_csv_and_parquet(df, out)
    back_csv = spark.read.schema(df.schema).option("header", True).csv(f"{out}/csv")
    back_parquet = spark.read.parquet(f"{out}/parquet")
    rows = sorted(map(tuple, df.collect()), key=str)
    assert sorted(map(tuple, back_csv.collect()), key=str) == rows
    assert sorted(map(tuple, back_parquet.collect()), key=str) == rows


def test_mrr_movements_previous_row_matches_plain_lag(spark):
    import datetime as dt
    import random

    rng = random.Random(4)
    rows = []
    for c in range(6):
        months = sorted(rng.sample(range(24), 10))  # live months with gaps (a customer who returns)
        for m in months:
            for s in range(rng.randint(1, 3) if c else 4):  # several subscriptions live on one month start
                rows.append((dt.date(2022 + m // 12, m % 12 + 1, 1), f"c{c}", f"s{c}-{s}-{rng.randint(0, 99):02d}",
                             "Growth", float(rng.randint(1, 5) * 100)))
    rows += [(dt.date(2023, 1, 1), "c0", f"h{i:04d}", "Growth", float(i % 7)) for i in range(300)]  # a heavy month
    df = spark.createDataFrame(rows, "month date, customer_id string, subscription_id string, plan_name string, mrr double")
    got = warehouse.mrr_movements(df).toPandas().sort_values(["customer_id", "month", "subscription_id"]).reset_index(drop=True)
    exp = df.toPandas().sort_values(["customer_id", "month", "subscription_id"]).reset_index(drop=True)
    exp["prev_mrr"] = exp.groupby("customer_id")["mrr"].shift(1)
    assert got["prev_mrr"].isna().equals(exp["prev_mrr"].isna())
    assert np.allclose(got["prev_mrr"].fillna(-1), exp["prev_mrr"].fillna(-1))


def test_drift_history_appends_and_exposes_latest(spark):
    import tempfile
    import time

    from revspark.plans import drift, score_monitoring

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = fraud_features.fraud_feature_table(read_table(spark, base, "card_txns"))
    scored = score_monitoring.scored_job_input(spark, base)
    history = tempfile.mkdtemp(prefix="revspark-drift-history-")
    first = drift.drift_check_run(spark, table, scored, history).collect()
    time.sleep(1)
    second = drift.drift_check_run(spark, table, scored, history).collect()
    checks = spark.read.parquet(f"{history}/checks").orderBy("checked_at").collect()
    assert len(checks) == 2 and checks[0] == first[0] and checks[1] == second[0]
    assert second[0]["checked_at"] > first[0]["checked_at"] and second[0]["columns_checked"] == 12
    cols = spark.read.parquet(f"{history}/columns")
    assert cols.count() == 24 and cols.select("checked_at").distinct().count() == 2


def test_accepted_and_quarantined_requests_partition_the_input(spark, odd):
    import tempfile

    validated = fraud_features.validate_requests(read_table(spark, odd, "score_requests")).drop("velocity")
    root = tempfile.mkdtemp(prefix="revspark-requests-")
    fraud_features.split_requests(validated, f"{root}/accepted", f"{root}/quarantine")
    accepted = spark.read.parquet(f"{root}/accepted")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert accepted.count() + quarantine.count() == read_table(spark, odd, "score_requests").count()
    assert quarantine.where(F.col("reject_reason").isNull()).count() == 0
    assert "reject_reason" not in accepted.columns


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_acquisition_cohorts_never_exceed_their_signups(spark, dataset):
    b = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    df = warehouse.cohort_retention_acquired_job(spark, b).toPandas()
    assert df.cohort_size.notna().all()
    assert (df.retention_rate <= 100.0).all() and (df.active_customers <= df.cohort_size).all()
    assert df.period_number.between(0, 24).all()
