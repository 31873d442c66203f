"""Exact ranking and threshold metrics of scores against labels, per group, at any scale.

Scores are first reduced to one row per (group, distinct score) with positive and negative counts - a
map-side-combined aggregation, so a score value held by millions of rows costs one row. Running totals over
the descending distinct scores then come from :func:`revspark.operators.running.running_totals` (range
partitions, no single-task window), and the metrics are plain sums:

* ROC-AUC = Σ_s neg(s)·(pos_above(s) + pos(s)/2) / (P·N)  (ties count one half)
* average precision = Σ_s pos(s)/P · tp(s)/(tp(s)+fp(s)) with tp/fp counted at cut score >= s
* Kolmogorov-Smirnov D = max_x |F_a(x) - F_b(x)| over the union of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspark.operators.running import running_totals

GROUP_KEY = "_grp"


def _group_key(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One string key for the running-totals operator (it groups on string/int columns)."""
    if not group_cols:
        return df.withColumn(GROUP_KEY, F.lit(""))
    return df.withColumn(GROUP_KEY, F.to_json(F.struct(*[F.col(c) for c in group_cols])))


def ranking_metrics(df: DataFrame, group_cols: Sequence[str], score: str, label: str, threshold: float = 0.5) -> DataFrame:
    """Per group: rows, positives, roc_auc (null without both classes), avg_precision (null without positives), and tp, fp, fn and tn
    when scores from ``threshold`` on are taken as positive."""
    g = list(group_cols)
    counts = df.groupBy(*g, F.col(score).alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("_neg"),
    )
    keyed = _group_key(counts, g)
    rt = running_totals(
        keyed, [F.col("_s").desc()], {"_tp": F.col("_pos"), "_fp": F.col("_neg")}, group_by=[GROUP_KEY]
    )
    above = F.col("_s") >= threshold

    def total(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("bigint")

    per = rt.frame.groupBy(*g).agg(
        total("_pos", above).alias("tp"), total("_neg", above).alias("fp"),
        total("_pos", ~above).alias("fn"), total("_neg", ~above).alias("tn"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("_negatives"),
        F.sum(F.col("_neg") * (F.col("_tp") - F.col("_pos") + F.col("_pos") / 2.0)).alias("_auc_num"),
        F.sum(F.col("_pos") * F.col("_tp") / (F.col("_tp") + F.col("_fp"))).alias("_ap_num"),
    )
    p, n = F.col("positives"), F.col("_negatives")
    return per.select(
        *g,
        (p + n).cast("bigint").alias("rows"),
        p.cast("bigint").alias("positives"),
        F.when((p > 0) & (n > 0), F.col("_auc_num") / (p * n)).alias("roc_auc"),
        F.when(p > 0, F.col("_ap_num") / p).alias("avg_precision"),
        "tp", "fp", "fn", "tn",
    )


def ks_statistic(df: DataFrame, group_cols: Sequence[str], value: str, is_reference: str) -> DataFrame:
    """Per group: two-sample KS D, sample sizes and asymptotic p-value (100-term series)."""
    g = list(group_cols)
    counts = df.groupBy(*g, F.col(value).alias("_x")).agg(
        F.sum(F.when(F.col(is_reference), 1).otherwise(0)).alias("_a"),
        F.sum(F.when(F.col(is_reference), 0).otherwise(1)).alias("_b"),
    )
    keyed = _group_key(counts, g)
    rt = running_totals(keyed, [F.col("_x").asc()], {"_ca": F.col("_a"), "_cb": F.col("_b")}, group_by=[GROUP_KEY])
    tot = rt.frame.groupBy(*g).agg(F.sum("_a").alias("n_reference"), F.sum("_b").alias("n_current"))
    diff = rt.frame.join(tot, g) if g else rt.frame.crossJoin(tot)
    d = diff.groupBy(*g).agg(
        F.max(F.abs(F.col("_ca") / F.col("n_reference") - F.col("_cb") / F.col("n_current"))).alias("ks_statistic"),
        F.first("n_reference").alias("n_reference"),
        F.first("n_current").alias("n_current"),
    ).where((F.col("n_reference") > 0) & (F.col("n_current") > 0))
    n, m = F.col("n_reference"), F.col("n_current")
    lam = F.sqrt(n * m / (n + m)) * F.col("ks_statistic")
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(100)),
        F.lit(0.0),
        lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(-2.0 * j * j * lam * lam),
    )
    return d.select(
        *g, "ks_statistic",
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2.0 * series)).alias("p_value"),
        n.cast("bigint").alias("n_reference"), m.cast("bigint").alias("n_current"),
    )
