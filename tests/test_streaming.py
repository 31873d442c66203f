"""Streaming jobs equal their batch twins, survive a restart from the checkpoint without repeating output, and
keep their own laws."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from revspark.functions.columns import risk_level
from revspark.sources.tables import SCHEMAS, read_table
from revspark.streaming import jobs


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _dirs():
    root = tempfile.mkdtemp(prefix="revspark-stream-test-")
    return f"{root}/out", f"{root}/ck"


def _distinct_scores(spark, base):
    return read_table(spark, base, "score_log").where(F.col("fraud_score").isNotNull()).dropDuplicates(
        ["model_version", "transaction_id"]
    )


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_risk_rates_equal_batch_and_restart_repeats_nothing(spark, base):
    sink, ck = _dirs()
    got = jobs.risk_rates(spark, jobs.read_stream(spark, base, "score_log"), sink, ck)
    cols = ["window_start", "window_end", "model_version", "risk_level", "count"]
    first = _rows(got, cols)
    batch = _distinct_scores(spark, base).groupBy(
        F.window("scored_at", "1 minute").alias("w"), "model_version", risk_level("fraud_score").alias("risk_level")
    ).count().select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_version",
                     "risk_level", "count")
    assert first == _rows(batch, cols)
    again = jobs.risk_rates(spark, jobs.read_stream(spark, base, "score_log"), sink, ck)
    assert _rows(again, cols) == first


def test_score_hist_equals_batch(spark, base):
    sink, ck = _dirs()
    got = jobs.score_hist(spark, jobs.read_stream(spark, base, "score_log"), sink, ck)
    cols = ["window_start", "window_end", "model_version", "le", "count"]
    batch = _distinct_scores(spark, base).groupBy(
        F.window("scored_at", "5 minutes", "1 minute").alias("w"), "model_version",
        jobs.score_bucket(F.col("fraud_score")).alias("le"),
    ).count().select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_version", "le", "count")
    assert _rows(got, cols) == _rows(batch, cols)
    # Every score falls in exactly five windows.
    n = _distinct_scores(spark, base).count()
    assert got.agg(F.sum("count")).first()[0] == 5 * n


def test_score_bucket_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.3,), (0.300001,), (1.0,)], "s double")
    assert [r[0] for r in df.select(jobs.score_bucket(F.col("s"))).collect()] == [0.1, 0.1, 0.3, 0.4, 1.0]


def test_kpis_and_log_table(spark, base):
    sink, ck = _dirs()
    got = {r["model_version"]: r for r in jobs.running_kpis(spark, jobs.read_stream(spark, base, "score_log"), sink,
                                                           sink + "-log", ck).collect()}
    batch = _distinct_scores(spark, base)
    exp = {r["model_version"]: r for r in batch.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("fraud_score") >= 0.5, 1)).alias("f"),
        F.avg("fraud_score").alias("m"), F.max("scored_at").alias("last")).collect()}
    for v, r in exp.items():
        assert got[v]["processed"] == r["n"] and got[v]["flagged"] == r["f"]
        assert got[v]["mean_score"] == pytest.approx(r["m"])
        assert got[v]["fraud_rate"] == pytest.approx(r["f"] / max(1, r["n"]))
        assert got[v]["last_scored_at"] == r["last"]
    log = spark.read.parquet(sink + "-log")
    assert log.count() == batch.count() == log.dropDuplicates(["model_version", "transaction_id"]).count()


def test_quantiles_within_rank_error(spark, base):
    sink, ck = _dirs()
    got = jobs.score_quantiles(spark, jobs.read_stream(spark, base, "score_log"), sink, ck).collect()
    scores = _distinct_scores(spark, base).select("model_version", "fraud_score").toPandas()
    assert len(got) == 3 * scores.model_version.nunique()
    for r in got:
        s = np.sort(scores[scores.model_version == r["model_version"]].fraud_score.to_numpy())
        le, lt = (s <= r["value"]).mean(), (s < r["value"]).mean()
        assert lt - 0.01 <= r["quantile"] <= le + 0.01


def test_dedup_keeps_earliest_delivery(spark, base):
    sink, ck = _dirs()
    got = jobs.dedup_requests(spark, jobs.read_stream(spark, base, "score_requests"), sink, ck).toPandas()
    raw = read_table(spark, base, "score_requests").select(*jobs.DEDUP_COLUMNS).toPandas()
    with_id = raw[raw.transaction_id.notna()]
    first = with_id.sort_values("received_at").drop_duplicates("transaction_id")
    assert got.transaction_id.dropna().is_unique
    assert len(got) == with_id.transaction_id.nunique() + raw.transaction_id.isna().sum()
    g = got[got.transaction_id.notna()].set_index("transaction_id").sort_index()
    f = first.set_index("transaction_id").sort_index()
    assert (g.received_at.values == f.received_at.values).all()


def test_dedup_restart_does_not_repeat(spark):
    # Two made-up deliveries of one request arriving in separate files, plus one request without an id.
    root = tempfile.mkdtemp(prefix="revspark-stream-src-")
    schema = SCHEMAS["score_requests"]
    t0 = dt.datetime(2025, 1, 1, 0, 0, 0)

    def write(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/stage/{name}")
        part = [p for p in os.listdir(f"{root}/stage/{name}") if p.endswith(".parquet")][0]
        os.makedirs(f"{root}/in", exist_ok=True)
        os.replace(f"{root}/stage/{name}/{part}", f"{root}/in/score_requests_{name}.parquet")

    def req(tid, minutes):
        return (tid, "u1", "m1", "retail", "US", 10.0, None, False, None, None, None, None, None,
                t0 + dt.timedelta(minutes=minutes))

    sink, ck = _dirs()
    write("a", [req("r1", 0), req(None, 1)])
    first = jobs.dedup_requests(spark, jobs.read_stream(spark, f"{root}/in", "score_requests"), sink, ck).count()
    write("b", [req("r1", 5)])
    second = jobs.dedup_requests(spark, jobs.read_stream(spark, f"{root}/in", "score_requests"), sink, ck).count()
    assert first == 2 and second == 2


def _brute_stream_velocity(pdf):
    hist = {}
    out = []
    for r in pdf.itertuples(index=False):
        t = int(r.timestamp.value // 1_000_000_000)
        h = hist.setdefault(r.user_id, [])
        w7 = [x for x in h if t - 604800 <= x[0] < t]
        w1 = [x for x in h if t - 3600 <= x[0] < t]
        out.append((r.transaction_id, len(w1), len(w7), sum(x[1] for x in w7), len({x[2] for x in w7})))
        h.append((t, r.amount, r.merchant_id))
    return out


def test_stream_velocity_uses_arrival_order(spark):
    # Made-up card rows, one of them stored after later rows although its timestamp is earlier.
    root = tempfile.mkdtemp(prefix="revspark-vel-")
    t0 = pd.Timestamp("2024-10-01 10:00:00")
    rows = [("a", "u1", "m1", 10.0, t0), ("b", "u1", "m2", 20.0, t0 + pd.Timedelta(minutes=10)),
            ("c", "u1", "m1", 30.0, t0 + pd.Timedelta(minutes=20)), ("late", "u1", "m3", 5.0, t0 + pd.Timedelta(minutes=15)),
            ("d", "u1", "m2", 7.0, t0 + pd.Timedelta(minutes=30)), ("e", "u2", "m9", 1.0, t0)]
    pdf = pd.DataFrame(rows, columns=["transaction_id", "user_id", "merchant_id", "amount", "timestamp"])
    full = pdf.assign(merchant_category="retail", merchant_country="US", is_online=False, device_fingerprint=None,
                      user_home_country="US", credit_limit=1000.0, account_age_days=10, is_fraud=0, fraud_type=None)
    spark.createDataFrame(full[SCHEMAS["card_txns"].fieldNames()], SCHEMAS["card_txns"]).coalesce(1).write.parquet(f"{root}/stage")
    part = [p for p in os.listdir(f"{root}/stage") if p.endswith(".parquet")][0]
    os.makedirs(f"{root}/in")
    os.replace(f"{root}/stage/{part}", f"{root}/in/card_txns.parquet")
    sink, ck = _dirs()
    got = {r["transaction_id"]: r for r in jobs.stream_velocity(spark, jobs.read_stream(spark, f"{root}/in", "card_txns"), sink, ck).collect()}
    for tid, c1, c7, s7, u7 in _brute_stream_velocity(pdf):
        assert got[tid]["txn_count_1h"] == c1 and got[tid]["txn_count_7d"] == c7
        assert got[tid]["amt_sum_7d"] == pytest.approx(s7) and got[tid]["unique_merchants_7d"] == u7
    # The late row sees the two earlier-stamped rows stored before it, not row c, which is stamped after it.
    assert got["late"]["txn_count_1h"] == 2


SCORED = ["transaction_id", "fraud_score", "risk_level", "is_fraud", "decision", "threshold_used", "received_at"]


def _without_new_ids(rows):
    return sorted(("new" if r[0].startswith("gen-") else r[0], *r[1:]) for r in rows)


def test_stream_velocity_of_given_rows(spark, base):
    """Rows out of time order, on all cards but the busiest."""
    sink, ck = _dirs()
    got = jobs.stream_velocity(spark, jobs.read_stream(spark, base, "card_txns"), sink, ck).toPandas()
    rows = pd.read_parquet(f"{base}/card_txns.parquet", columns=["transaction_id", "user_id", "merchant_id", "amount", "timestamp"])
    rows = rows[rows.user_id != "usr_0000000000"].assign(timestamp=lambda r: r.timestamp.astype("datetime64[ns]"))
    columns = ["transaction_id", "txn_count_1h", "txn_count_7d", "amt_sum_7d", "unique_merchants_7d"]
    got = got[got.user_id != "usr_0000000000"][columns]
    expected = pd.DataFrame(_brute_stream_velocity(rows), columns=columns)
    got, expected = (df.astype(dict.fromkeys(columns[1:], float)).sort_values(columns, ignore_index=True) for df in (got, expected))
    pd.testing.assert_frame_equal(got, expected)


def test_registered_jobs_go_on_where_they_stopped(spark, base):
    """A second call finds no new files: it runs no micro-batch and returns the same rows."""
    first = jobs.stream_dedup_job(spark, base)
    files = sorted(first.inputFiles())
    again = jobs.stream_dedup_job(spark, base)
    assert sorted(again.inputFiles()) == files and again.count() == first.count()
