"""Feature drift between the training period and later card transactions, and the scheduled drift check.

Numeric columns: Wasserstein-1 distance between the two empirical distributions divided by the population
standard deviation of the reference values. W1 = ∫|F_ref − F_cur| dx is summed over consecutive distinct values
(one row per column and distinct value after a map-side-combined count, then exact running totals over range
partitions - no column's values are ever gathered in one task). Categorical columns: Jensen-Shannon distance
(natural log) between the category frequencies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.operators.running import running_totals
from revspark.plans import fraud_features, score_monitoring
from revspark.session import ensure_checkpoint_dir
from revspark.sources.sinks import append_rows, shared_path
from revspark.sources.tables import read_table

NUMERIC = ["amount", "hour_of_day", "txn_count_1h", "txn_count_24h", "amt_sum_24h", "amt_zscore_7d",
           "burst_ratio_1h", "credit_utilization_24h", "merchant_fraud_rate"]
CATEGORICAL = ["is_online", "is_cross_border", "device_is_shared"]
ALL_ROWS = "all rows"
DRIFT_SCORE = 0.1
DATASET_SHARE = 0.5


def value_counts(table: DataFrame, split: dt.datetime) -> DataFrame:
    """One pass over the feature table: per monitored column and distinct value, the reference and current
    row counts. Numeric columns keep ``num`` (double), categorical ones ``cat`` (text); nulls are dropped.
    The column ``ALL_ROWS`` has the sizes of both periods, so that the costly feature table is worked out once.
    The result holds one row per distinct value, far smaller than the table, and is materialised once."""
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("num"), F.lit(None).cast("string").alias("cat"))
             for c in NUMERIC]
    items += [F.struct(F.lit(c).alias("column"), F.lit(None).cast("double").alias("num"), F.col(c).cast("string").alias("cat"))
              for c in CATEGORICAL]
    items.append(F.struct(F.lit(ALL_ROWS).alias("column"), F.lit(None).cast("double").alias("num"), F.lit("").alias("cat")))
    long = table.select((F.col("timestamp") < F.lit(split)).alias("_ref"), F.explode(F.array(*items)).alias("i")).select(
        "_ref", "i.column", "i.num", "i.cat"
    ).where(F.col("num").isNotNull() | F.col("cat").isNotNull())
    counts = long.groupBy("column", "num", "cat").agg(
        F.sum(F.when(F.col("_ref"), 1).otherwise(0)).cast("double").alias("n_ref"),
        F.sum(F.when(F.col("_ref"), 0).otherwise(1)).cast("double").alias("n_cur"),
    )
    ensure_checkpoint_dir(table.sparkSession)
    return counts.checkpoint(eager=True)


def wasserstein_scores(counts: DataFrame) -> DataFrame:
    num = counts.where(F.col("num").isNotNull()).select("column", F.col("num").alias("value"), "n_ref", "n_cur")
    rt = running_totals(num, [F.col("value").asc()], {"c_ref": F.col("n_ref"), "c_cur": F.col("n_cur")},
                        group_by=["column"], previous_of="value")
    tot = num.groupBy("column").agg(
        F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"),
        (F.sum(F.col("n_ref") * F.col("value")) / F.sum("n_ref")).alias("mean_ref"),
    )
    # F at the previous distinct value = running total before this row.
    gap = F.abs((F.col("c_ref") - F.col("n_ref")) / F.col("tot_ref") - (F.col("c_cur") - F.col("n_cur")) / F.col("tot_cur"))
    w1 = rt.frame.join(F.broadcast(tot), "column").groupBy("column").agg(
        F.sum(F.when(F.col("prev_value").isNotNull(), gap * (F.col("value") - F.col("prev_value"))).otherwise(0.0)).alias("w1"),
        F.first("tot_ref").alias("tot_ref"), F.first("tot_cur").alias("tot_cur"),
    )
    # Population deviation of the reference values from the counts, centred on the mean (two passes).
    sd = num.join(F.broadcast(tot.select("column", "mean_ref")), "column").groupBy("column").agg(
        F.sqrt(F.sum(F.col("n_ref") * (F.col("value") - F.col("mean_ref")) ** 2) / F.sum("n_ref")).alias("sd")
    )
    j = w1.join(sd, "column", "left")
    score = (
        F.when((F.col("tot_ref") == 0) | (F.col("tot_cur") == 0), F.lit(None).cast("double"))
        .when(F.col("sd") > 0, F.col("w1") / F.col("sd"))
        .when(F.col("w1") == 0, F.lit(0.0))
        .otherwise(F.lit(float("inf")))
    )
    return j.select("column", F.lit("wasserstein").alias("method"), score.alias("score"))


def jensen_shannon_scores(counts: DataFrame) -> DataFrame:
    cat = counts.where(F.col("cat").isNotNull() & (F.col("column") != ALL_ROWS)).select("column", F.col("cat").alias("value"), "n_ref", "n_cur")
    tot = cat.groupBy("column").agg(F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"))
    p = F.col("n_ref") / F.col("tot_ref")
    q = F.col("n_cur") / F.col("tot_cur")
    m = (p + q) / 2

    def kl(a):
        return F.when(a > 0, a * F.log(a / m)).otherwise(0.0)

    js = cat.join(F.broadcast(tot), "column").groupBy("column").agg(F.sum(0.5 * kl(p) + 0.5 * kl(q)).alias("jsd"))
    return js.select("column", F.lit("jensen_shannon").alias("method"), F.sqrt(F.greatest(F.col("jsd"), F.lit(0.0))).alias("score"))


def column_drift(table: DataFrame, split: dt.datetime = fraud_features.TRAIN_END) -> DataFrame:
    return _column_scores(value_counts(table, split))


def _column_scores(counts: DataFrame) -> DataFrame:
    scores = wasserstein_scores(counts).unionByName(jensen_shannon_scores(counts))
    return scores.select("column", "method", "score", (F.col("score") >= DRIFT_SCORE).alias("drifted"))


def _verdict(cols: DataFrame, counts: DataFrame) -> DataFrame:
    sizes = counts.where(F.col("column") == ALL_ROWS)
    n = sizes.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("n_ref", "n_reference"), ("n_cur", "n_current"))])
    checked = len(NUMERIC) + len(CATEGORICAL)
    share = cols.agg((F.count(F.when(F.col("drifted"), 1)) / checked).alias("drift_share"))
    return share.crossJoin(n).select(
        (F.col("drift_share") >= DATASET_SHARE).alias("drift_detected"), "drift_share",
        F.col("n_reference").cast("bigint"), F.col("n_current").cast("bigint"),
        F.lit(checked).cast("int").alias("columns_checked"),
    )


def dataset_drift(table: DataFrame, split: dt.datetime = fraud_features.TRAIN_END) -> DataFrame:
    """Share of drifted columns, verdict and the sizes of the two periods."""
    counts = value_counts(table, split)
    return _verdict(_column_scores(counts), counts)


def drift_check_run(spark: SparkSession, table: DataFrame, scored: DataFrame, history_dir: str,
                    model_version: str = "fraud-ens-v1", split: dt.datetime = fraud_features.TRAIN_END) -> DataFrame:
    """Run one drift check, append it and its per-column results to the history under ``history_dir`` and
    return the latest check of the history.

    The per-column results are written first and the verdict is derived from the written rows, so the
    feature table is scored once per run.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    checked_at = F.lit(now).cast("timestamp")
    counts = value_counts(table, split)
    append_rows(_column_scores(counts).select(checked_at.alias("checked_at"), "*"), f"{history_dir}/columns")
    cols = spark.read.parquet(f"{history_dir}/columns").where(F.col("checked_at") == checked_at)
    ds = _verdict(cols, counts)
    ks = score_monitoring.score_ks(scored.where(F.col("model_version") == model_version)).select(
        F.col("ks_statistic").alias("score_ks_statistic"), F.col("p_value").alias("score_p_value"),
        F.col("drift_detected").alias("score_drift_detected"),
    )
    run = ds.join(ks, how="left").select(checked_at.alias("checked_at"), *ds.columns, *ks.columns)
    append_rows(run, f"{history_dir}/checks")
    history = spark.read.parquet(f"{history_dir}/checks")
    return history.orderBy(F.col("checked_at").desc()).limit(1)


def _with_verdict(checks: DataFrame) -> DataFrame:
    """Logged checks with their number of columns, drifted share and verdict; a check without results has not drifted."""
    drifted = F.size(F.filter(F.coalesce("results", F.array()), lambda r: _score_drifted(r["score"])))
    n = F.size(F.coalesce("results", F.array()))
    share = F.when(n > 0, drifted / F.greatest(n, F.lit(1))).otherwise(0.0)
    return checks.select("*", n.alias("columns_checked"), share.alias("drift_share"), (share >= DATASET_SHARE).alias("drift_detected"))


def _score_drifted(score: Column) -> Column:
    """Whether a column's score counts as drift: infinity does, a missing score or NaN does not."""
    return F.coalesce((score >= DRIFT_SCORE) & ~F.isnan(score), F.lit(False))


def drift_history(checks: DataFrame) -> DataFrame:
    """Every logged check with its verdict, one row per tested column, newest first. A check without results keeps one row."""
    rows = _with_verdict(checks).select("*", F.explode_outer("results").alias("_r"))
    return rows.select(
        "check_id", "checked_at", "drift_detected", "drift_share", "n_reference", "n_current", "columns_checked",
        F.col("_r.column").alias("column"), F.col("_r.method").alias("method"), F.col("_r.score").alias("score"),
        F.when(F.col("columns_checked") > 0, _score_drifted(F.col("_r.score"))).alias("drifted"),
    ).orderBy(F.desc("checked_at"), F.desc("check_id"), "column")


def drift_status(checks: DataFrame, scored: DataFrame, model_version: str = "fraud-ens-v1") -> DataFrame:
    """One row: the latest logged check, the number of checks and the live model's score statistics. Runs no new check."""
    shown = ["check_id", "checked_at", "drift_detected", "drift_share", "n_reference", "n_current", "columns_checked"]
    latest = F.max_by(F.struct(*shown), F.struct("checked_at", "check_id"))
    status = _with_verdict(checks).agg(F.count("*").alias("check_count"), latest.alias("_latest"))
    live = score_monitoring.score_stats(scored.where(F.col("model_version") == model_version))
    return status.join(live, how="left").select(
        "check_count", *[F.col(f"_latest.{name}").alias(name) for name in shown],
        F.coalesce("count", F.lit(0)).cast("bigint").alias("score_count"), F.col("mean").alias("score_mean"),
        F.col("p95").alias("score_p95"), F.coalesce("fraud_rate", F.lit(0.0)).alias("fraud_rate"),
    )


# ------------------------------------------------------------------------------------------- jobs


def _table(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud_features.fraud_feature_table(read_table(spark, base_dir, "card_txns"))


def column_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_drift(_table(spark, base_dir))


def dataset_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset_drift(_table(spark, base_dir))


def drift_check_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift_check_run(
        spark, _table(spark, base_dir), score_monitoring.scored_job_input(spark, base_dir),
        shared_path(spark, "drift-history"),
    )


def drift_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift_history(read_table(spark, base_dir, "drift_checks"))


def drift_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift_status(read_table(spark, base_dir, "drift_checks"), score_monitoring.scored_job_input(spark, base_dir))
