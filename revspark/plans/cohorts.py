"""Cohort retention analytics over the signup-cohort mart.

All inputs here are already small: one row per cohort and period (at most 25 periods per cohort, one cohort per
spine month), so un-partitioned windows over periods or cohorts hold a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspark.functions.columns import month_label, round_half_away, safe_div
from revspark.plans import warehouse

MAX_PERIOD = 24

# Industry retention benchmarks (percent retained) at anchor periods: best-in-class, good and average bands.
BENCHMARK_PERIODS = [0, 1, 2, 3, 4, 5, 6, 9, 12, 18, 24]
BENCHMARK_BEST = [100, 93, 87, 82, 79, 76, 74, 69, 65, 58, 53]
BENCHMARK_GOOD = [100, 88, 80, 73, 68, 64, 61, 54, 50, 43, 38]
BENCHMARK_AVERAGE = [100, 80, 68, 60, 53, 48, 44, 37, 33, 28, 24]


def retention_matrix(cohort: DataFrame, max_period: int = MAX_PERIOD) -> DataFrame:
    """One row per cohort, one column per period; month_0 is always 100."""
    wide = cohort.groupBy("cohort_month").pivot("period_number", list(range(max_period + 1))).agg(
        F.first("retention_rate")
    )
    cols = [F.lit(100.0).alias("month_0")] + [
        round_half_away(F.col(str(k)), 1).alias(f"month_{k}") for k in range(1, max_period + 1)
    ]
    return wide.select("cohort_month", month_label("cohort_month").alias("cohort_label"), *cols)


def retention_curve(cohort: DataFrame) -> DataFrame:
    """Mean, median and quartiles of retention per period (exact, linear interpolation)."""
    r = F.col("retention_rate")
    return cohort.groupBy("period_number").agg(
        round_half_away(F.avg(r), 1).alias("avg_retention"),
        round_half_away(F.percentile(r, 0.5), 1).alias("median_retention"),
        round_half_away(F.percentile(r, 0.25), 1).alias("p25_retention"),
        round_half_away(F.percentile(r, 0.75), 1).alias("p75_retention"),
        F.count(F.lit(1)).cast("bigint").alias("cohort_count"),
    ).select(F.col("period_number").cast("int"), "avg_retention", "median_retention", "p25_retention",
             "p75_retention", "cohort_count")


def cohort_ltv(curve: DataFrame, avg_mrr: DataFrame) -> DataFrame:
    """Cumulative retained months along the curve times the average MRR (``avg_mrr``: one-row frame)."""
    w = Window.orderBy("period_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.coalesce(F.sum(F.col("avg_retention") / 100.0).over(w), F.lit(0.0))
    return (
        curve.crossJoin(F.broadcast(avg_mrr))
        .withColumn("cumulative_months_retained", cum)
        .withColumn("estimated_ltv", round_half_away(F.col("cumulative_months_retained") * F.col("avg_mrr"), 0))
        .drop("avg_mrr")
    )


def cohort_size_trend(cohort: DataFrame) -> DataFrame:
    """Period-0 size per cohort, change against the previous cohort row and 3-row average."""
    w = Window.orderBy("cohort_month")
    w3 = w.rowsBetween(-2, Window.currentRow)
    size = F.col("cohort_size")
    prev = F.lag(size).over(w)
    return cohort.where(F.col("period_number") == 0).select(
        "cohort_month", F.col("active_customers").cast("bigint").alias("cohort_size")
    ).select(
        "cohort_month",
        "cohort_size",
        round_half_away(safe_div(100.0 * (size - prev), prev.cast("double")), 1).alias("mom_growth_pct"),
        F.when(F.count(F.lit(1)).over(w3) == 3, F.avg(size).over(w3)).alias("avg_3mo"),
    )


def month12_retention(cohort: DataFrame) -> DataFrame:
    p12 = cohort.where(F.col("period_number") == 12)
    return p12.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(0.0))
        .otherwise(round_half_away(F.avg("retention_rate"), 1))
        .alias("month12_retention")
    )


def _fill_by_position(col: str, pos: str = "_pos") -> F.Column:
    """Linear interpolation by row position between the nearest non-null rows; trailing nulls repeat the
    last value, leading nulls stay null."""
    before = Window.orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy(pos).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pv = F.last(F.col(col), ignorenulls=True).over(before)
    pp = F.last(F.when(F.col(col).isNotNull(), F.col(pos)), ignorenulls=True).over(before)
    nv = F.first(F.col(col), ignorenulls=True).over(after)
    np_ = F.first(F.when(F.col(col).isNotNull(), F.col(pos)), ignorenulls=True).over(after)
    interp = pv + (nv - pv) * (F.col(pos) - pp) / (np_ - pp)
    return (
        F.when(F.col(col).isNotNull(), F.col(col))
        .when(pv.isNotNull() & nv.isNotNull(), interp)
        .when(pv.isNotNull(), pv)
        .cast("double")
    )


def benchmark_comparison(curve: DataFrame) -> DataFrame:
    """Retention curve beside the three benchmark bands, gaps interpolated by row position."""
    spark = curve.sparkSession
    anchors = spark.createDataFrame(
        list(zip(BENCHMARK_PERIODS, map(float, BENCHMARK_BEST), map(float, BENCHMARK_GOOD), map(float, BENCHMARK_AVERAGE))),
        "period_number int, benchmark_best_in_class double, benchmark_good double, benchmark_average double",
    )
    rows = curve.join(F.broadcast(anchors), "period_number", "left").withColumn(
        "_pos", F.row_number().over(Window.orderBy("period_number"))
    )
    cols = ["avg_retention", "median_retention", "p25_retention", "p75_retention",
            "benchmark_best_in_class", "benchmark_good", "benchmark_average"]
    filled = rows.select("period_number", "cohort_count", "_pos", *[_fill_by_position(c).alias(c) for c in cols])
    return filled.select(
        "period_number", "avg_retention", "median_retention", "p25_retention", "p75_retention", "cohort_count",
        "benchmark_best_in_class", "benchmark_good", "benchmark_average",
    )


def cohort_kpis(curve: DataFrame, cohort: DataFrame) -> DataFrame:
    """Mean retention after 1, 3 and 12 months and the number of cohorts. A period without a row has retention 0; a
    period whose mean is unknown stays null."""
    def at(k):
        there = F.col("period_number") == k
        return F.when(F.count_if(there) > 0, F.max(F.when(there, F.col("avg_retention")))).otherwise(0.0)

    k = curve.agg(at(1).alias("m1_retention"), at(3).alias("m3_retention"), at(12).alias("m12_retention"))
    n = cohort.agg(F.countDistinct("cohort_month").cast("bigint").alias("cohorts"))
    return k.crossJoin(n)


# ------------------------------------------------------------------------------------------- jobs


def _cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.mart_cohort_analysis_job(spark, base_dir)


def retention_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention_matrix(_cohort(spark, base_dir))


def retention_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention_curve(_cohort(spark, base_dir))


def cohort_ltv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    metrics = warehouse.int_customer_metrics_job(spark, base_dir)
    avg_mrr = metrics.agg(F.avg("mrr").alias("avg_mrr"))
    return cohort_ltv(retention_curve(_cohort(spark, base_dir)), avg_mrr)


def cohort_size_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_size_trend(_cohort(spark, base_dir))


def month12_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return month12_retention(_cohort(spark, base_dir))


def benchmark_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return benchmark_comparison(retention_curve(_cohort(spark, base_dir)))


def cohort_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cohort = _cohort(spark, base_dir)
    return cohort_kpis(retention_curve(cohort), cohort)
