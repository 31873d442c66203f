"""Operators checked against brute-force versions on small inputs built here (odd rows included)."""

import datetime as dt
import os
import random

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revspark.operators import rolling
from revspark.operators.intervals import expand_live_months
from revspark.operators.metrics import ks_statistic, ranking_metrics
from revspark.operators.rolling import VELOCITY_NAMES, add_velocity
from revspark.operators.running import global_row_number, ntile_expr, quantile_bucket_expr, running_totals
from revspark.sources.tables import read_table


def test_running_totals_matches_cumsum_per_group(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]), rng.randint(0, 20), float(rng.randint(-5, 5))) for _ in range(500)]
    rows += [("d", 3, 1.0)] * 40  # one key value holding many rows
    df = spark.createDataFrame(rows, "g string, k int, v double").withColumn("id", F.monotonically_increasing_id())
    rt = running_totals(df, [F.col("k").asc(), F.col("id").asc()], {"cv": F.col("v"), "n": F.lit(1)},
                        group_by=["g"], num_partitions=7)
    got = rt.frame.toPandas().sort_values(["g", "k", "id"]).reset_index(drop=True)
    exp = df.toPandas().sort_values(["g", "k", "id"]).reset_index(drop=True)
    exp["cv"] = exp.groupby("g")["v"].cumsum()
    exp["n"] = exp.groupby("g").cumcount() + 1
    assert np.allclose(got["cv"], exp["cv"]) and (got["n"] == exp["n"]).all()
    assert rt.total("n", ("d",)) == 40


def test_running_totals_previous_value(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 4.0), ("x", 2.0), ("y", 5.0)], "g string, v double")
    rt = running_totals(df, [F.col("v").asc()], {"c": F.lit(1)}, group_by=["g"], previous_of="v", num_partitions=3)
    got = {(r["g"], r["v"]): r["prev_v"] for r in rt.frame.collect()}
    assert got == {("x", 1.0): None, ("x", 2.0): 1.0, ("x", 4.0): 2.0, ("y", 5.0): None}


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 13, 29, 100])
def test_ntile_matches_sql_ntile(spark, n):
    ids = [f"c{i:03d}" for i in range(n)]
    keys = [random.Random(i).choice([None, 1, 2, 3]) for i in range(n)]
    df = spark.createDataFrame(list(zip(ids, keys)), "id string, k int")
    rt = global_row_number(df, [F.col("k").desc_nulls_last()], "id", "rn")
    got = {r["id"]: r["t"] for r in rt.frame.select("id", ntile_expr(F.col("rn"), n, 5).alias("t")).collect()}
    con = duckdb.connect()
    con.register("t", pd.DataFrame({"id": ids, "k": keys}))
    exp = dict(con.execute("SELECT id, ntile(5) OVER (ORDER BY k DESC NULLS LAST, id) FROM t").fetchall())
    assert got == exp


@pytest.mark.parametrize("n", [1, 2, 5, 7, 10, 11, 399])
def test_quantile_buckets_are_equal_frequency_rank_buckets(spark, n):
    df = spark.createDataFrame([(i,) for i in range(1, n + 1)], "rn long")
    got = [r[0] for r in df.select(quantile_bucket_expr(F.col("rn"), n, 5)).orderBy("rn").collect()]
    exp = [1 if n == 1 else max(1, -(-((r - 1) * 5) // (n - 1))) for r in range(1, n + 1)]
    assert got == exp and min(got) >= 1 and max(got) <= 5


def test_live_month_expansion_equals_theta_join(spark):
    d = dt.date
    periods = [
        ("a", d(2021, 1, 1), d(2021, 3, 1)),   # starts on the 1st, ends on a 1st (exclusive)
        ("b", d(2021, 1, 15), None),           # open end
        ("c", d(2021, 2, 10), d(2021, 2, 20)),  # covers no month start
        ("d", d(2021, 5, 1), d(2021, 4, 1)),   # ends before it starts
        ("e", d(2020, 6, 3), d(2021, 2, 2)),   # starts before the calendar
    ]
    df = spark.createDataFrame(periods, "id string, s date, e date")
    got = sorted((r["id"], r["month"]) for r in expand_live_months(df, "s", "e", F.lit(d(2021, 1, 1)), F.lit(d(2021, 6, 1))).collect())
    months = [d(2021, m, 1) for m in range(1, 7)]
    exp = sorted((i, m) for i, s, e in periods for m in months if s <= m < (e or d(2099, 12, 31)))
    assert got == exp


def _brute_velocity(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    pdf["sec"] = (pdf["timestamp"].astype("int64") // 1_000_000_000).astype("int64")
    out = []
    for _, r in pdf.iterrows():
        same = pdf[pdf.user_id == r.user_id]
        feats = {}
        for n, w in {"1h": 3600, "6h": 21600, "24h": 86400, "7d": 604800}.items():
            win = same[(same.sec >= r.sec - w) & (same.sec < r.sec)]
            feats[n] = win
        out.append((r.transaction_id, len(feats["7d"]), float(feats["24h"].amount.sum()),
                    len(set(feats["7d"].merchant_id)), float(feats["7d"].amount.std(ddof=0)) if len(feats["7d"]) > 1 else 0.0))
    return pd.DataFrame(out, columns=["transaction_id", "c7", "s24", "u7", "sd7"])


def test_velocity_matches_brute_force_and_hot_key_split(spark):
    base = pd.Timestamp("2024-10-01")
    rng = random.Random(3)
    rows = []
    for i in range(300):
        user = "hot" if i % 2 == 0 else rng.choice(["u1", "u2", "u3"])
        t = base + pd.Timedelta(seconds=rng.randint(0, 20 * 86400))
        rows.append((f"t{i}", user, f"m{rng.randint(0, 6)}", float(rng.randint(1, 500)), t.to_pydatetime(), rng.random() < 0.5))
    rows.append(rows[0])  # an exact repeat of a row: both copies counted, neither sees the other
    rows.append(("same_sec", "hot", "m1", 10.0, rows[2][4], True))  # a second row in the same second
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, merchant_id string, amount double, "
                                     "timestamp timestamp, is_online boolean")
    plain = add_velocity(df, hot_rows=10_000).toPandas()
    split = add_velocity(df, hot_rows=20, chunk_seconds=86_400).toPandas()
    key = ["transaction_id", "timestamp"]
    plain = plain.sort_values(key + VELOCITY_NAMES).reset_index(drop=True)
    split = split.sort_values(key + VELOCITY_NAMES).reset_index(drop=True)
    assert len(plain) == len(rows) == len(split)
    assert np.allclose(plain[VELOCITY_NAMES].to_numpy(), split[VELOCITY_NAMES].to_numpy())
    exp = _brute_velocity(pd.DataFrame(rows, columns=["transaction_id", "user_id", "merchant_id", "amount", "timestamp", "is_online"]))
    got = plain.drop_duplicates("transaction_id").set_index("transaction_id")
    exp = exp.drop_duplicates("transaction_id").set_index("transaction_id")
    assert np.allclose(got.loc[exp.index, "txn_count_7d"], exp["c7"])
    assert np.allclose(got.loc[exp.index, "amt_sum_24h"], exp["s24"])
    assert np.allclose(got.loc[exp.index, "unique_merchants_7d"], exp["u7"])
    assert np.allclose(got.loc[exp.index, "amt_std_7d"], exp["sd7"])


def _brute_auc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l == 1]
    neg = [s for s, l in zip(scores, labels) if l == 0]
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


def _brute_ap(scores, labels):
    total_pos = sum(labels)
    ap, prev_recall = 0.0, 0.0
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for x, l in zip(scores, labels) if x >= s and l == 1)
        fp = sum(1 for x, l in zip(scores, labels) if x >= s and l == 0)
        recall = tp / total_pos
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    return ap


def test_ranking_metrics_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["v1", "v2"]), round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(400)]
    rows += [("v3", 0.5, 0), ("v3", 0.5, 1)]  # all scores tied
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r for r in ranking_metrics(df, ["g"], "s", "y").collect()}
    for g in ("v1", "v2", "v3"):
        sc = [r[1] for r in rows if r[0] == g]
        lb = [r[2] for r in rows if r[0] == g]
        assert got[g]["roc_auc"] == pytest.approx(_brute_auc(sc, lb))
        assert got[g]["avg_precision"] == pytest.approx(_brute_ap(sc, lb))
        assert got[g]["rows"] == len(sc)


def test_ks_statistic_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(round(rng.random(), 2), rng.random() < 0.4) for _ in range(300)]
    df = spark.createDataFrame(rows, "x double, ref boolean")
    got = ks_statistic(df, [], "x", "ref").first()
    a = np.array([x for x, r in rows if r])
    b = np.array([x for x, r in rows if not r])
    grid = np.unique(np.concatenate([a, b]))
    d = max(abs((a <= v).mean() - (b <= v).mean()) for v in grid)
    assert got["ks_statistic"] == pytest.approx(d)
    assert 0.0 <= got["p_value"] <= 1.0


def test_velocity_hot_card_split_on_real_table(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    card = read_table(spark, base, "card_txns")
    a = add_velocity(card, hot_rows=10_000_000).select("transaction_id", *VELOCITY_NAMES).toPandas()
    b = add_velocity(card, hot_rows=50).select("transaction_id", *VELOCITY_NAMES).toPandas()
    a = a.sort_values(["transaction_id"] + VELOCITY_NAMES).reset_index(drop=True)
    b = b.sort_values(["transaction_id"] + VELOCITY_NAMES).reset_index(drop=True)
    assert np.allclose(a[VELOCITY_NAMES].to_numpy(), b[VELOCITY_NAMES].to_numpy())


def test_running_totals_carries_previous_values_across_partitions(spark):
    rng = random.Random(2)
    rows = [("hot", i, float(rng.randint(0, 9))) for i in range(300)]  # one group holding most rows
    rows += [(f"g{i % 5}", i, float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, k int, v double")
    rt = running_totals(df, [F.col("k").asc()], {}, group_by=["g"], carry=["v"], num_partitions=9)
    got = rt.frame.toPandas().sort_values(["g", "k"]).reset_index(drop=True)
    exp = df.toPandas().sort_values(["g", "k"]).reset_index(drop=True)
    exp["prev_v"] = exp.groupby("g")["v"].shift(1)
    assert got["prev_v"].isna().equals(exp["prev_v"].isna())
    assert np.allclose(got["prev_v"].fillna(-1).astype(float), exp["prev_v"].fillna(-1))


def test_velocity_answers_a_card_while_its_rows_arrive():
    rng = np.random.default_rng(5)
    count, read = 60_000, []
    whole = pa.RecordBatch.from_pydict({
        "name": [f"payment {k}" for k in range(count)], "_key": ["a"] * 50_000 + ["b"] * 10_000, "_chunk": np.zeros(count, np.int64),
        "_sec": np.concatenate([np.sort(rng.integers(0, 30 * 86_400, n)) for n in (50_000, 10_000)]), "_amount": rng.integers(1, 10**9, count),
        "_online": rng.integers(0, 2, count), "_merchant": [None if k == 7 else f"m{k}" for k in rng.integers(0, 400, count)],
        "_event": rng.random(count) < 0.9, "_target": rng.random(count) < 0.8, "_own": [f"t{k}" for k in range(count)],
    })

    def arriving():
        for start in range(0, count, 3000):
            read.append(start)
            yield whole.slice(start, 3000)

    found, read_before = [], []
    for batch in rolling.answered(arriving(), ["name"]):
        found.append(batch)
        read_before.append(len(read))
    assert read_before[0] == 1 and len(found) > 10
    assert pa.Table.from_batches(found).equals(pa.Table.from_batches(rolling.answered(iter([whole]), ["name"])))


def test_velocity_values_stay_beside_their_rows():
    """Rows that nobody asks about, at the end or alone in a batch too, get no values and move no others."""
    rng = np.random.default_rng(6)
    count = 9000
    target = rng.random(count) < 0.5
    target[2000:4000] = target[-1500:] = False
    whole = pa.RecordBatch.from_pydict({
        "_key": ["a"] * 5000 + [None] * 4000, "_chunk": np.zeros(count, np.int64),
        "_sec": np.concatenate([np.sort(rng.integers(0, 20 * 86_400, n)) for n in (5000, 4000)]), "_amount": rng.integers(1, 10**9, count),
        "_online": rng.integers(0, 2, count), "_merchant": [f"m{k}" for k in rng.integers(0, 40, count)], "_event": np.ones(count, bool), "_target": target,
    })
    batches = (tuple(whole.slice(start, 700).columns) for start in range(0, count, 700))
    found = pa.concat_arrays(list(rolling._in_place(batches)))
    assert found.is_valid().to_pylist() == target.tolist()
    expected = pa.Table.from_batches(rolling.answered(iter([whole]), ["_target"])).select(VELOCITY_NAMES)
    assert found.drop_null().to_pylist() == expected.to_pylist()
