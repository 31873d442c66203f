"""Monitoring and evaluation of production fraud scores (``score_log``) against card labels.

The scored log is the distinct score_log rows with a score, each joined to its card transaction (card rows are
first reduced to one per transaction_id, since repeats are exact copies). Both sides are shuffled on
transaction_id once; the de-duplication of the log then reuses that partitioning.

Per-version top-k views use ``row_number() <= k`` windows, which Spark plans with a partial per-partition
group limit before the shuffle, so only k rows per version and partition move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspark.functions.columns import FRAUD_THRESHOLD, RISK_LEVELS, decision, risk_level, round_half_away
from revspark.operators.metrics import ks_statistic, ranking_metrics
from revspark.sources.sinks import output_root
from revspark.sources.tables import read_table

HIST_BINS = 40
BUCKET_BOUNDS = [round(0.1 * i, 1) for i in range(1, 11)]
# Upper bounds (seconds) of the inference-latency histogram.
LATENCY_BOUNDS = [0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1.0]
SWEEP_THRESHOLDS = [0.3, 0.4, 0.5, 0.6, 0.7, 0.8]
QUANTILES = [0.5, 0.95, 0.99]
# Scores of transactions before this instant form the reference sample of the score-drift test.
SCORE_DRIFT_SPLIT = dt.datetime(2024, 12, 15)


def scored_log(score_log: DataFrame, card: DataFrame) -> DataFrame:
    """Distinct scored rows with the card transaction's category, country, amount, label and time."""
    cards = card.select(
        "transaction_id", "merchant_category", "merchant_country", "amount",
        F.col("is_fraud").alias("label"), F.col("timestamp").alias("txn_ts"),
    ).dropDuplicates(["transaction_id"])
    log = score_log.where(F.col("fraud_score").isNotNull())
    return log.join(cards, "transaction_id").dropDuplicates(["model_version", "transaction_id"])


def _flagged():
    return F.col("fraud_score") >= FRAUD_THRESHOLD


def fraud_by_category(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("merchant_category").isNotNull()).groupBy("model_version", "merchant_category").agg(
        F.avg(F.when(_flagged(), 1.0).otherwise(0.0)).alias("flag_rate"), F.count(F.lit(1)).alias("count")
    )


def fraud_by_country(scored: DataFrame, top: int = 10) -> DataFrame:
    per = scored.where(F.col("merchant_country").isNotNull()).groupBy("model_version", "merchant_country").agg(
        F.avg(F.when(_flagged(), 1.0).otherwise(0.0)).alias("flag_rate"), F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy("model_version").orderBy(F.col("flag_rate").desc(), F.col("count").desc(), F.col("merchant_country"))
    return per.select("*", F.row_number().over(w).cast("int").alias("rank")).where(F.col("rank") <= top).select(
        "model_version", "rank", "merchant_country", "flag_rate", "count"
    )


def score_stats(scored: DataFrame) -> DataFrame:
    """Count, mean, exact 95th percentile and flagged rate per version. The percentile runs over
    (distinct score, frequency) pairs, so its state is bounded by the number of distinct scores."""
    per_score = scored.groupBy("model_version", "fraud_score").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(_flagged(), 1).otherwise(0)).alias("_f")
    )
    g = per_score.groupBy("model_version").agg(
        F.sum("_n").alias("count"),
        (F.sum(F.col("fraud_score") * F.col("_n")) / F.sum("_n")).alias("_mean"),
        F.percentile(F.col("fraud_score"), F.lit(0.95), F.col("_n")).alias("_p95"),
        F.sum("_f").alias("_flagged"),
    )
    return g.select(
        "model_version",
        F.col("count").cast("bigint"),
        round_half_away("_mean", 4).alias("mean"),
        round_half_away("_p95", 4).alias("p95"),
        round_half_away(F.col("_flagged") / F.greatest(F.col("count"), F.lit(1)), 4).alias("fraud_rate"),
    )


def fraud_kpis(scored: DataFrame) -> DataFrame:
    day = F.to_date("scored_at")
    per_day = scored.groupBy("model_version", day.alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(_flagged(), 1)).alias("_f")
    )
    # One row per version and calendar day: a small window.
    marked = per_day.select("*", F.max("_day").over(Window.partitionBy("model_version")).alias("_last"))
    g = marked.groupBy("model_version").agg(
        F.sum("_n").alias("total"),
        F.sum("_f").alias("frauds"),
        F.sum(F.when(F.col("_day") == F.col("_last"), F.col("_f")).otherwise(0)).alias("alerts_today"),
    )
    return g.select(
        "model_version", F.col("total").cast("bigint"), F.col("frauds").cast("bigint"),
        (100.0 * F.col("frauds") / F.greatest(F.col("total"), F.lit(1))).alias("fraud_rate_pct"),
        F.col("alerts_today").cast("bigint"),
    )


def score_histogram(scored: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    spark = scored.sparkSession
    # Decimal arithmetic: 0.075·40 is exactly 3, not 2.999… as in binary floating point.
    b = F.least(F.floor(F.col("fraud_score").cast("decimal(12,6)") * bins), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy("model_version", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = scored.select("model_version").distinct().crossJoin(
        F.broadcast(spark.range(bins).select(F.col("id").cast("int").alias("bin")))
    )
    return grid.join(counts, ["model_version", "bin"], "left").select(
        "model_version", "bin",
        (F.col("bin") / float(bins)).alias("lower"), ((F.col("bin") + 1) / float(bins)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def score_trend(scored: DataFrame, last: int = 200, window: int = 20) -> DataFrame:
    newest = Window.partitionBy("model_version").orderBy(F.col("scored_at").desc(), F.col("transaction_id").desc())
    kept = scored.select("model_version", "transaction_id", "scored_at", F.col("fraud_score").alias("score"),
                         F.row_number().over(newest).alias("_k")).where(F.col("_k") <= last)
    # At most `last` rows per version from here on.
    oldest = Window.partitionBy("model_version").orderBy("scored_at", "transaction_id")
    return kept.select(
        "model_version",
        (F.row_number().over(oldest) - 1).cast("int").alias("idx"),
        "transaction_id", "scored_at", "score",
        F.avg("score").over(oldest.rowsBetween(-(window - 1), Window.currentRow)).alias("rolling_mean"),
    )


def fraud_alert_feed(scored: DataFrame, limit: int = 50) -> DataFrame:
    w = Window.partitionBy("model_version").orderBy(F.col("scored_at").desc(), F.col("transaction_id").asc())
    s = F.col("fraud_score")
    return scored.where(_flagged()).select("*", F.row_number().over(w).cast("int").alias("rank")).where(
        F.col("rank") <= limit
    ).select(
        "model_version", "rank", "transaction_id", "scored_at", "fraud_score",
        F.when(s < 0.8, "HIGH").otherwise("CRITICAL").alias("risk_level"),
        "amount", "merchant_category", "merchant_country",
    )


def decisions(scored: DataFrame, score_col: str = "fraud_score") -> DataFrame:
    """Risk level, flag and approve/review/decline decision of every score."""
    s = F.col(score_col)
    return scored.select(
        "transaction_id", "model_version",
        round_half_away(s, 6).alias("fraud_score"),
        risk_level(s).alias("risk_level"),
        (s >= FRAUD_THRESHOLD).alias("is_fraud"),
        decision(s).alias("decision"),
        F.lit(FRAUD_THRESHOLD).alias("threshold_used"),
    )


def batch_score_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(_flagged(), 1)).cast("bigint").alias("flagged")
    )


def risk_level_counts(scored: DataFrame) -> DataFrame:
    spark = scored.sparkSession
    levels = spark.createDataFrame([(lv,) for lv in RISK_LEVELS], "risk_level string")
    counts = scored.groupBy("model_version", risk_level("fraud_score").alias("risk_level")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = scored.select("model_version").distinct().crossJoin(F.broadcast(levels))
    return grid.join(counts, ["model_version", "risk_level"], "left").select(
        "model_version", "risk_level", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def cumulative_buckets(df: DataFrame, value: F.Column, bounds: list[float], group: str = "model_version") -> DataFrame:
    """Counter-style cumulative histogram: rows with value <= le for each bound and +Inf (one pass)."""
    aggs = [F.count(F.when(value <= b, 1)).alias(f"le_{i}") for i, b in enumerate(bounds)]
    g = df.groupBy(group).agg(*aggs, F.count(F.lit(1)).alias("le_inf"))
    pairs = [F.struct(F.lit(float(b)).alias("le"), F.col(f"le_{i}").alias("cumulative_count")) for i, b in enumerate(bounds)]
    pairs.append(F.struct(F.lit(float("inf")).alias("le"), F.col("le_inf").alias("cumulative_count")))
    return g.select(group, F.explode(F.array(*pairs)).alias("b")).select(
        group, "b.le", F.col("b.cumulative_count").cast("bigint").alias("cumulative_count")
    )


def score_buckets(scored: DataFrame) -> DataFrame:
    return cumulative_buckets(scored, F.col("fraud_score"), BUCKET_BOUNDS)


def quantiles_from_buckets(buckets: DataFrame, quantiles: list[float] = QUANTILES) -> DataFrame:
    """Estimate quantiles from cumulative bucket counts by linear interpolation inside the bucket
    (a +Inf bucket gives the largest finite bound). Input: (model_version, metric, le, cumulative_count)."""
    spark = buckets.sparkSession
    key = ["model_version", "metric"]
    # At most a dozen buckets per (version, metric).
    w = Window.partitionBy(*key).orderBy("le")
    b = buckets.select(
        *key, "le", "cumulative_count",
        F.coalesce(F.lag("le").over(w), F.lit(0.0)).alias("_lower"),
        F.coalesce(F.lag("cumulative_count").over(w), F.lit(0)).alias("_below"),
        F.max(F.when(F.col("le") < float("inf"), F.col("le"))).over(Window.partitionBy(*key)).alias("_maxb"),
        F.max("cumulative_count").over(Window.partitionBy(*key)).alias("_total"),
    )
    qs = spark.createDataFrame([(q,) for q in quantiles], "quantile double")
    cand = b.crossJoin(F.broadcast(qs)).withColumn("_rank", F.col("quantile") * F.col("_total")).where(
        (F.col("cumulative_count") >= F.col("_rank")) & (F.col("_total") > 0)
    )
    fields = ["le", "cumulative_count", "_lower", "_below", "_maxb", "_rank"]
    first = cand.groupBy(*key, "quantile").agg(F.min_by(F.struct(*fields), F.col("le")).alias("r")).select(
        *key, "quantile", *[F.col(f"r.{f}").alias(f) for f in fields]
    )
    inside = (F.col("_rank") - F.col("_below")) / (F.col("cumulative_count") - F.col("_below"))
    value = F.when(F.col("le") == float("inf"), F.col("_maxb")).otherwise(
        F.col("_lower") + (F.col("le") - F.col("_lower")) * F.when(F.col("cumulative_count") > F.col("_below"), inside).otherwise(0.0)
    )
    return first.select(*key, "quantile", value.alias("value"))


def histogram_quantile(scored: DataFrame, log_distinct: DataFrame) -> DataFrame:
    score_h = score_buckets(scored).withColumn("metric", F.lit("fraud_score"))
    lat_h = cumulative_buckets(log_distinct, F.col("latency_ms") / 1000.0, LATENCY_BOUNDS).withColumn(
        "metric", F.lit("latency_seconds")
    )
    return quantiles_from_buckets(score_h.unionByName(lat_h))


def _safe(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classifier_metrics(scored: DataFrame, threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    j = ranking_metrics(scored, ["model_version"], "fraud_score", "label", threshold)
    p = _safe(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    return j.select(
        "model_version", "roc_auc", "avg_precision",
        F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)).alias("f1"),
        p.alias("precision"), r.alias("recall"), "tn", "fp", "fn", "tp",
        F.lit(threshold).alias("threshold"),
    )


def threshold_sweep(scored: DataFrame, thresholds: list[float] = SWEEP_THRESHOLDS) -> DataFrame:
    aggs = []
    pos = F.col("label") == 1
    for i, t in enumerate(thresholds):
        pred = F.col("fraud_score") >= t
        aggs += [F.count(F.when(pred & pos, 1)).alias(f"tp{i}"), F.count(F.when(pred & ~pos, 1)).alias(f"fp{i}")]
    g = scored.groupBy("model_version").agg(*aggs, F.count(F.when(pos, 1)).alias("total_fraud"))
    rows = F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"))
        for i, t in enumerate(thresholds)
    ])
    x = g.select("model_version", "total_fraud", F.explode(rows).alias("r")).select("model_version", "total_fraud", "r.*")
    p = F.col("tp") / F.greatest(F.col("tp") + F.col("fp"), F.lit(1))
    r = F.col("tp") / F.greatest(F.col("total_fraud"), F.lit(1))
    return x.select(
        "model_version", "threshold", p.alias("precision"), r.alias("recall"),
        (2 * p * r / F.greatest(p + r, F.lit(1e-9))).alias("f1"),
        F.col("tp").cast("bigint").alias("caught"), F.col("total_fraud").cast("bigint").alias("total_fraud"),
    )


def evaluation_report(scored: DataFrame, threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    j = ranking_metrics(scored, ["model_version"], "fraud_score", "label", threshold)
    p = F.col("tp") / F.greatest(F.col("tp") + F.col("fp"), F.lit(1))
    r = F.col("tp") / F.greatest(F.col("tp") + F.col("fn"), F.lit(1))
    return j.select(
        "model_version", "rows", (F.col("positives") / F.col("rows")).alias("fraud_rate"),
        "roc_auc", "avg_precision",
        F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)).alias("f1"),
        p.alias("precision"), r.alias("recall"),
        (F.col("fp") / F.greatest(F.col("fp") + F.col("tn"), F.lit(1))).alias("fpr"),
        "tp", "fp", "fn", "tn",
    )


def performance_by_window(scored: DataFrame, threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    day = scored.withColumn("day", F.to_date("txn_ts"))
    j = ranking_metrics(day, ["model_version", "day"], "fraud_score", "label", threshold)
    p = _safe(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    return j.select(
        "model_version", "day", "rows", "positives", "roc_auc", "avg_precision",
        p.alias("precision"), r.alias("recall"),
        F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)).alias("f1"),
    )


def score_ks(scored: DataFrame, split: dt.datetime = SCORE_DRIFT_SPLIT, alpha: float = 0.05) -> DataFrame:
    ks = ks_statistic(
        scored.withColumn("_ref", F.col("txn_ts") < F.lit(split)), ["model_version"], "fraud_score", "_ref"
    )
    return ks.select(
        "model_version", "ks_statistic", "p_value", (F.col("p_value") < alpha).alias("drift_detected"),
        "n_reference", "n_current",
    )


def blend_weight_search(scored: DataFrame, v1: str = "fraud-ens-v1", v2: str = "fraud-ens-v2") -> DataFrame:
    """Average precision of w·s1 + (1-w)·s2 for w = 0.30 … 0.70 on transactions scored by both versions."""
    s1 = scored.where(F.col("model_version") == v1).select("transaction_id", F.col("fraud_score").alias("s1"), "label")
    s2 = scored.where(F.col("model_version") == v2).select("transaction_id", F.col("fraud_score").alias("s2"))
    both = s1.join(s2, "transaction_id")
    weights = [round(0.30 + 0.05 * i, 2) for i in range(9)]
    blended = both.select(
        "label", "s1", "s2", F.explode(F.array(*[F.lit(w) for w in weights])).alias("weight")
    ).withColumn("_b", F.col("weight") * F.col("s1") + (1 - F.col("weight")) * F.col("s2"))
    m = ranking_metrics(blended, ["weight"], "_b", "label")
    best = Window.orderBy(F.col("avg_precision").desc_nulls_last(), F.col("weight").asc())
    # Nine rows.
    return m.select(
        "weight", "rows", "avg_precision", (F.row_number().over(best) == 1).alias("is_best")
    )


# ------------------------------------------------------------------------------------------- jobs


def scored_job_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_log(read_table(spark, base_dir, "score_log"), read_table(spark, base_dir, "card_txns"))


def fraud_by_category_job(spark, base_dir):
    return fraud_by_category(scored_job_input(spark, base_dir))


def fraud_by_country_job(spark, base_dir):
    return fraud_by_country(scored_job_input(spark, base_dir))


def score_stats_job(spark, base_dir):
    return score_stats(scored_job_input(spark, base_dir))


def fraud_kpis_job(spark, base_dir):
    return fraud_kpis(scored_job_input(spark, base_dir))


def score_histogram_job(spark, base_dir):
    return score_histogram(scored_job_input(spark, base_dir))


def score_trend_job(spark, base_dir):
    return score_trend(scored_job_input(spark, base_dir))


def fraud_alert_feed_job(spark, base_dir):
    return fraud_alert_feed(scored_job_input(spark, base_dir))


def batch_decisions_job(spark, base_dir):
    return decisions(scored_job_input(spark, base_dir))


def batch_score_summary_job(spark, base_dir):
    return batch_score_summary(scored_job_input(spark, base_dir))


def risk_level_counts_job(spark, base_dir):
    return risk_level_counts(scored_job_input(spark, base_dir))


def score_buckets_job(spark, base_dir):
    return score_buckets(scored_job_input(spark, base_dir))


def histogram_quantile_job(spark, base_dir):
    log = read_table(spark, base_dir, "score_log").dropDuplicates(["model_version", "transaction_id"])
    return histogram_quantile(scored_job_input(spark, base_dir), log)


def classifier_metrics_job(spark, base_dir):
    return classifier_metrics(scored_job_input(spark, base_dir))


def threshold_sweep_job(spark, base_dir):
    return threshold_sweep(scored_job_input(spark, base_dir))


def evaluation_report_job(spark, base_dir):
    """Evaluation report per model version, also written as JSON."""
    report = evaluation_report(scored_job_input(spark, base_dir))
    path = output_root(spark, "evaluation-report")
    report.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(report.schema).json(path)


def performance_by_window_job(spark, base_dir):
    return performance_by_window(scored_job_input(spark, base_dir))


def score_ks_job(spark, base_dir):
    return score_ks(scored_job_input(spark, base_dir))


def blend_weight_search_job(spark, base_dir):
    return blend_weight_search(scored_job_input(spark, base_dir))
