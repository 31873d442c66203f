"""Executive revenue views over the revenue-summary mart: headline KPIs, trend, waterfall and plan mix.

The mart has one row per calendar month, so every window here spans a bounded number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspark.functions.columns import month_label, round_half_away
from revspark.operators.intervals import expand_live_months
from revspark.plans import warehouse

PLANS = warehouse.PLANS


def _z(c):
    return F.coalesce(F.col(c), F.lit(0.0))


def _latest(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("total_mrr").isNotNull())
    return rows.orderBy(F.col("month").desc()).limit(1)


def executive_kpis(summary: DataFrame) -> DataFrame:
    """Latest month's MRR, ARR, customers and ARPU with deltas against the previous month and health flags."""
    rows = summary.where(F.col("total_mrr").isNotNull())
    w = Window.orderBy("month")
    with_prev = rows.select(
        "*",
        F.coalesce(F.lag("total_mrr").over(w), F.lit(0.0)).alias("_prev_mrr"),
        F.coalesce(F.lag("arpu").over(w), F.lit(0.0)).alias("_prev_arpu"),
        F.row_number().over(Window.orderBy(F.col("month").desc())).alias("_rk"),
    ).where(F.col("_rk") == 1)
    mrr, arpu = F.col("total_mrr"), F.coalesce(F.col("arpu"), F.lit(0.0))
    mrr_delta = mrr - F.col("_prev_mrr")
    arpu_delta = arpu - F.col("_prev_arpu")
    return with_prev.select(
        "month",
        mrr.alias("mrr"),
        (12 * mrr).alias("arr"),
        F.col("active_customers").cast("bigint"),
        arpu.alias("arpu"),
        _z("revenue_quick_ratio").alias("revenue_quick_ratio"),
        _z("mrr_growth_pct").alias("mrr_growth_pct"),
        _z("gross_churn_rate_pct").alias("gross_churn_rate_pct"),
        mrr_delta.alias("mrr_delta"),
        (100.0 * mrr_delta / F.greatest(F.abs(F.col("_prev_mrr")), F.lit(1.0))).alias("mrr_delta_pct"),
        arpu_delta.alias("arpu_delta"),
        (100.0 * arpu_delta / F.greatest(F.abs(F.col("_prev_arpu")), F.lit(1.0))).alias("arpu_delta_pct"),
        (_z("gross_churn_rate_pct") < 3).alias("churn_ok"),
        (_z("revenue_quick_ratio") >= 4).alias("quick_ratio_ok"),
    )


def _fixed(value: Column, digits: int) -> Column:
    """A number as text with a fixed number of decimals, halves rounded away from zero."""
    return F.format_string(f"%.{digits}f", round_half_away(value, digits))


def money_text(value: Column) -> Column:
    """Dollars in short form: '$1.25M', '$3.4K' or '$870'."""
    return (
        F.when(value >= 1_000_000, F.concat(F.lit("$"), _fixed(value / 1_000_000, 2), F.lit("M")))
        .when(value >= 1_000, F.concat(F.lit("$"), _fixed(value / 1_000, 1), F.lit("K")))
        .otherwise(F.concat(F.lit("$"), _fixed(value, 0)))
    )


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """The four headline KPIs as display text, one row each, from the one-row result of :func:`executive_kpis`."""
    growth = F.col("mrr_growth_pct")
    trend = F.concat(F.when(growth >= 0, "▲ ").otherwise("▼ "), _fixed(F.abs(growth), 1), F.lit("% MoM"))
    cards = [
        ("Monthly Recurring Revenue", money_text(F.col("mrr")), trend, growth >= 0),
        ("Active Customers", F.format_number("active_customers", 0), F.concat(F.lit("ARPU: "), money_text(F.col("arpu")), F.lit("/mo")), F.lit(True)),
        ("Gross Churn Rate", F.concat(_fixed(F.col("gross_churn_rate_pct"), 1), F.lit("%")), F.lit("Target: <3.0%"), F.col("churn_ok")),
        ("Revenue Quick Ratio", F.concat(_fixed(F.col("revenue_quick_ratio"), 2), F.lit("x")), F.lit("Healthy if > 4x"), F.col("quick_ratio_ok")),
    ]
    rows = [
        F.struct(F.lit(k).alias("position"), F.lit(label).alias("label"), value.alias("value_text"), note.alias("note_text"), healthy.alias("healthy"))
        for k, (label, value, note, healthy) in enumerate(cards, 1)
    ]
    return kpis.select(F.inline(F.array(*rows)))


def net_revenue_retention(stg_subs: DataFrame, first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Per month start, what the customers of twelve months before pay now, split into expansion, contraction and churn.

    Every live month counts once as the present and once as the base of the month a year later, so one aggregation by
    customer and month brings both together. A month without a base has no row.
    """
    live = expand_live_months(
        stg_subs.where(F.col("mrr") > 0), "start_date", "end_date", F.add_months(F.lit(first), -12), F.lit(last)
    ).select("customer_id", "month", F.col("mrr").cast("decimal(18,2)").alias("mrr"))
    none = F.lit(0).cast("decimal(18,2)")
    both = live.select("customer_id", F.inline(F.array(
        F.struct(F.col("month"), none.alias("base"), F.col("mrr").alias("now")),
        F.struct(F.add_months("month", 12).alias("month"), F.col("mrr").alias("base"), none.alias("now")),
    ))).where(F.col("month").between(first, last))
    customers = both.groupBy("customer_id", "month").agg(F.sum("base").alias("b"), F.sum("now").alias("c")).where("b > 0")
    b, c = F.col("b"), F.col("c")
    months = customers.groupBy("month").agg(
        F.count("*").alias("base_customers"), F.count_if(c > 0).alias("retained_customers"), F.sum(b).alias("base_mrr"),
        F.sum(F.greatest(c - b, F.lit(0))).alias("expansion_mrr"), F.sum(F.when((c > 0) & (c < b), b - c).otherwise(0)).alias("contraction_mrr"),
        F.sum(F.when(c == 0, b).otherwise(0)).alias("churned_mrr"), F.sum(c).alias("current_mrr"),
    )
    money = ["base_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "current_mrr"]
    kept = F.col("base_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return months.select(
        "month", "base_customers", "retained_customers", *[F.col(m).cast("double").alias(m) for m in money],
        (100 * F.col("current_mrr").cast("double") / F.col("base_mrr").cast("double")).alias("nrr_pct"),
        (100 * kept.cast("double") / F.col("base_mrr").cast("double")).alias("grr_pct"),
    )


def mrr_trend_24m(summary: DataFrame, months: int = 24) -> DataFrame:
    rows = summary.where(F.col("total_mrr").isNotNull())
    w = Window.orderBy(F.col("month").desc())
    return rows.select(
        "month", "total_mrr", "mrr_3mo_avg", F.row_number().over(w).alias("_rk")
    ).where(F.col("_rk") <= months).select(
        "month", month_label("month", 2).alias("month_label"), "total_mrr", "mrr_3mo_avg"
    )


def latest_waterfall(summary: DataFrame) -> DataFrame:
    """The latest month's MRR movement as four labelled bars."""
    latest = _latest(summary)
    bars = F.array(
        F.struct(F.lit("New").alias("component"), _z("new_mrr").alias("amount")),
        F.struct(F.lit("Expansion").alias("component"), _z("expansion_mrr").alias("amount")),
        F.struct(F.lit("Contraction").alias("component"), (F.lit(0.0) - _z("contraction_mrr")).alias("amount")),
        F.struct(F.lit("Churn").alias("component"), _z("churn_mrr").alias("amount")),
    )
    return latest.select(F.explode(bars).alias("b")).select("b.component", "b.amount")


def plan_mix(summary: DataFrame) -> DataFrame:
    """Plan shares of the latest month's MRR; exactly one top plan (ties: earlier plan in list order)."""
    latest = _latest(summary)
    items = F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(p).alias("plan_name"), F.col(f"{p.lower()}_mrr").alias("mrr"))
        for i, p in enumerate(PLANS)
    ])
    rows = latest.select(F.explode(items).alias("p")).select("p.*").where(F.col("mrr") > 0)
    # At most four rows.
    tot = Window.partitionBy(F.lit(1))
    top = Window.orderBy(F.col("mrr").desc(), F.col("ord").asc())
    return rows.select(
        "plan_name",
        "mrr",
        (100.0 * F.col("mrr") / F.sum("mrr").over(tot)).alias("share_pct"),
        (F.row_number().over(top) == 1).alias("is_top"),
    )


# ------------------------------------------------------------------------------------------- jobs


def executive_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return executive_kpis(warehouse.mart_revenue_summary_job(spark, base_dir))


def mrr_trend_24m_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mrr_trend_24m(warehouse.mart_revenue_summary_job(spark, base_dir))


def latest_waterfall_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_waterfall(warehouse.mart_revenue_summary_job(spark, base_dir))


def plan_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_mix(warehouse.mart_revenue_summary_job(spark, base_dir))


def kpi_cards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_cards(executive_kpis_job(spark, base_dir))


def net_revenue_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return net_revenue_retention(warehouse.stg_subscriptions_job(spark, base_dir))
