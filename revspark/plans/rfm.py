"""Recency-frequency-monetary scoring and the outreach views built on it.

Scores are equal-frequency quintiles of exact global ranks (see :func:`revspark.operators.running.tile_scores`),
so scoring millions of customers never sorts them in one task. Segment names come from a small rule table
joined by broadcast (its size is fixed: 27 tier patterns at most).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspark.functions.columns import round_half_away
from revspark.operators.running import tile_scores
from revspark.plans import warehouse
from revspark.session import ensure_checkpoint_dir

# Named segment per (recency, frequency, monetary) tier pattern; H = High, M = Mid, L = Low.
SEGMENT_RULES = {
    "HHH": "Champions",
    "HHM": "Loyal Customers", "HMH": "Loyal Customers",
    "HMM": "Potential Loyalists",
    "HLL": "New Customers",
    "HLM": "Promising",
    "MHH": "At Risk",
    "MHM": "Needs Attention", "MMH": "Needs Attention",
    "LHH": "Can't Lose Them", "LMH": "Can't Lose Them",
    "LLH": "Hibernating", "LLM": "Hibernating",
    "LLL": "Lost",
}
# Outreach priority of each segment (1 = act first).
SEGMENT_PRIORITY = {
    "Can't Lose Them": 1, "At Risk": 2, "Champions": 3, "Loyal Customers": 4, "Needs Attention": 5,
    "Promising": 6, "Potential Loyalists": 7, "New Customers": 8, "Hibernating": 9, "Lost": 10,
}
AT_RISK_SEGMENTS = ["At Risk", "Can't Lose Them", "Needs Attention", "Hibernating"]


def _tier(score):
    return F.when(score >= 4, "H").when(score == 3, "M").otherwise("L")


def _tier_name(score):
    return F.when(score >= 4, "High").when(score == 3, "Mid").otherwise("Low")


def _lookup(col, mapping: dict):
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    return expr


def compute_rfm(
    metrics: DataFrame,
    id_col: str = "customer_id",
    recency_col: str = "days_since_last_event",
    frequency_col: str = "total_transactions",
    monetary_col: str = "ltv",
    n_quantiles: int = 5,
) -> DataFrame:
    """r/f/m scores 1..k, mean score, tiers, named segment and outreach priority per customer."""
    base = metrics.select(
        id_col,
        F.coalesce(F.col(recency_col), F.lit(999)).alias("_rec"),
        F.coalesce(F.col(frequency_col), F.lit(0)).alias("_freq"),
        F.coalesce(F.col(monetary_col), F.lit(0.0)).alias("_mon"),
    )
    scores = tile_scores(
        base,
        {"r_score": ("_rec", False), "f_score": ("_freq", True), "m_score": ("_mon", True)},
        id_col,
        n_quantiles,
        method="qcut",
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    rfm = round_half_away((r + f + m) / 3.0, 2)
    pattern = F.concat(_tier(r), _tier(f), _tier(m))
    fallback = (
        F.when(F.col("rfm_score") >= 4, "Champions")
        .when(F.col("rfm_score") >= 3, "Loyal Customers")
        .when(F.col("rfm_score") >= 2, "Needs Attention")
        .otherwise("Lost")
    )
    out = scores.select(
        id_col, r.cast("int").alias("r_score"), f.cast("int").alias("f_score"), m.cast("int").alias("m_score"),
        rfm.alias("rfm_score"),
        _tier_name(r).alias("r_tier"), _tier_name(f).alias("f_tier"), _tier_name(m).alias("m_tier"),
        pattern.alias("_pattern"),
    )
    out = out.withColumn("rfm_segment", F.coalesce(_lookup(F.col("_pattern"), SEGMENT_RULES), fallback))
    return out.select(
        id_col, "r_score", "f_score", "m_score", "rfm_score", "r_tier", "f_tier", "m_tier", "rfm_segment",
        _lookup(F.col("rfm_segment"), SEGMENT_PRIORITY).cast("int").alias("segment_priority"),
    )


def segment_summary(rfm_with_profile: DataFrame) -> DataFrame:
    """Per segment: size, share, value, health, score, churn and priority."""
    total = rfm_with_profile.agg(F.count(F.lit(1)).alias("_all"))
    g = rfm_with_profile.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("ltv").alias("_ltv"),
        F.sum(F.col("mrr").cast("decimal(38,2)")).alias("_mrr"),
        F.avg("health_score").alias("_health"),
        F.avg("rfm_score").alias("_rfm"),
        F.count(F.when(F.col("is_churned"), 1)).alias("churned_count"),
        F.first("segment_priority").alias("priority"),
    )
    return g.crossJoin(F.broadcast(total)).select(
        "rfm_segment",
        F.col("customer_count").cast("bigint").alias("customer_count"),
        round_half_away(100.0 * F.col("customer_count") / F.col("_all"), 1).alias("pct_of_total"),
        round_half_away("_ltv", 0).alias("avg_ltv"),
        round_half_away(F.col("_mrr").cast("double"), 0).alias("total_mrr"),
        round_half_away("_health", 1).alias("avg_health_score"),
        round_half_away("_rfm", 2).alias("avg_rfm_score"),
        F.col("churned_count").cast("bigint").alias("churned_count"),
        round_half_away(100.0 * F.col("churned_count") / F.col("customer_count"), 1).alias("churn_rate_pct"),
        F.col("priority").cast("int").alias("priority"),
    )


def top_opportunities(rfm_with_profile: DataFrame, n: int = 20) -> DataFrame:
    """The n highest-MRR customers in at-risk segments (a top-k: Spark plans it as TakeOrderedAndProject)."""
    top = (
        rfm_with_profile.where(F.col("rfm_segment").isin(AT_RISK_SEGMENTS))
        .orderBy(F.col("mrr").desc_nulls_last(), F.col("rfm_score").asc(), F.col("customer_id").asc())
        .limit(n)
    )
    # The frame holds at most n rows here.
    w = Window.orderBy(F.col("mrr").desc_nulls_last(), F.col("rfm_score").asc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id", "company_name", "plan_name", "mrr", "ltv", "rfm_segment", "rfm_score", "health_score",
        "days_since_last_event", "csm",
    )


def segment_kpis(rfm_with_profile: DataFrame) -> DataFrame:
    seg = F.col("rfm_segment")
    champ = seg == "Champions"
    risk = seg.isin("At Risk", "Can't Lose Them")
    mrr = F.col("mrr").cast("decimal(38,2)")
    g = rfm_with_profile.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count(F.when(champ, 1)).alias("champions"),
        F.sum(F.when(champ, mrr)).alias("_cm"),
        F.count(F.when(risk, 1)).alias("at_risk"),
        F.sum(F.when(risk, mrr)).alias("_rm"),
        F.avg("health_score").alias("avg_health_score"),
    )
    return g.select(
        F.col("total_customers").cast("bigint"),
        F.col("champions").cast("bigint"),
        (100.0 * F.col("champions") / F.col("total_customers")).alias("champions_pct"),
        F.coalesce(F.col("_cm").cast("double"), F.lit(0.0)).alias("champions_mrr"),
        F.col("at_risk").cast("bigint"),
        (100.0 * F.col("at_risk") / F.col("total_customers")).alias("at_risk_pct"),
        F.coalesce(F.col("_rm").cast("double"), F.lit(0.0)).alias("at_risk_mrr"),
        "avg_health_score",
    )


def mrr_by_industry(metrics: DataFrame) -> DataFrame:
    """Current MRR per (trimmed, upper-cased) industry; customers without industry are left out."""
    return (
        metrics.where(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(F.coalesce(F.sum(F.col("mrr").cast("decimal(38,2)")).cast("double"), F.lit(0.0)).alias("total_mrr"))
    )


# ------------------------------------------------------------------------------------------- jobs

PROFILE = ["company_name", "plan_name", "mrr", "ltv", "health_score", "days_since_last_event", "csm", "is_churned"]


def _rfm_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    metrics = warehouse.int_customer_metrics_job(spark, base_dir).checkpoint(eager=True)
    return compute_rfm(metrics).join(metrics.select("customer_id", *PROFILE), "customer_id")


def rfm_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return compute_rfm(warehouse.int_customer_metrics_job(spark, base_dir))


def segment_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_summary(_rfm_profile(spark, base_dir))


def top_opportunities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_opportunities(_rfm_profile(spark, base_dir))


def segment_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_kpis(_rfm_profile(spark, base_dir))


def mrr_by_industry_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mrr_by_industry(warehouse.int_customer_metrics_job(spark, base_dir))
