"""Revenue warehouse: staging, intermediate and mart models of the subscription business.

Each model is a function from upstream DataFrames to a DataFrame; :func:`build_models` runs them in layer
order and writes each one. Job functions ``*_job(spark, base_dir)`` read the raw tables from ``base_dir``.

Scale notes
* Every per-customer aggregate is a ``groupBy`` (partial aggregation before the shuffle), never a window, so a
  customer with a huge share of rows is combined map-side; the four left joins onto the customer table all
  use the same hash key and add no exchange of their own.
* Subscription-month membership is an interval expansion bounded by the calendar (see
  :mod:`revspark.operators.intervals`), not a nested-loop range join.
* Quintile scores use :mod:`revspark.operators.running` (range partitions, exact) instead of a window whose
  partition is all rows; the waterfall's previous live row uses windows bounded by one customer-month and by
  the calendar (one aggregated row per customer and month), never a customer's whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspark.functions.columns import month_diff, round_half_away, safe_div
from revspark.operators.intervals import expand_live_months
from revspark.operators.running import tile_scores
from revspark.session import ensure_checkpoint_dir
from revspark.sources.sinks import materialize, output_root
from revspark.sources.tables import read_table

# Parameters of the bundled data set: snapshot date and the month spine of cohort and plan views.
AS_OF = dt.date(2025, 1, 1)
SPINE_START = dt.date(2021, 1, 1)
SPINE_END = dt.date(2024, 12, 1)
PLANS = ["Starter", "Growth", "Professional", "Enterprise"]


# --------------------------------------------------------------------------------------------- staging


def stg_customers(accounts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Typed, trimmed account table with tenure, signup cohort and company-size segment."""
    emp = F.col("employee_count")
    size = (
        F.when(emp.between(1, 10), "Micro (1-10)")
        .when(emp.between(11, 50), "Small (11-50)")
        .when(emp.between(51, 200), "Mid-Market (51-200)")
        .when(emp.between(201, 1000), "Enterprise (201-1000)")
        .otherwise("Large Enterprise (1000+)")
    )
    asof = F.lit(as_of)
    return accounts.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.trim("company_name").alias("company_name"),
        F.upper(F.trim("industry")).alias("industry"),
        F.upper(F.trim("country")).alias("country"),
        F.col("plan").alias("plan_name"),
        "billing_cycle",
        "seats",
        "employee_count",
        "signup_date",
        "churned_at",
        "csm",
        "acquisition_channel",
        round_half_away("health_score", 1).alias("health_score"),
        "nps_score",
        (F.col("is_churned") != 0).alias("is_churned"),
        F.datediff(asof, "signup_date").alias("days_as_customer"),
        month_diff(asof, "signup_date").alias("months_as_customer"),
        F.trunc("signup_date", "MM").alias("signup_cohort"),
        size.alias("company_size_segment"),
    )


def stg_subscriptions(subscriptions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Subscription periods with rounded money, ARR, duration and status flags."""
    stop = F.coalesce(F.col("end_date"), F.lit(as_of))
    return subscriptions.where(F.col("subscription_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "subscription_id",
        "customer_id",
        F.col("plan").alias("plan_name"),
        "billing_cycle",
        round_half_away("mrr", 2).alias("mrr"),
        round_half_away(F.col("mrr") * 12, 2).alias("arr"),
        "start_date",
        "end_date",
        "status",
        F.datediff(stop, "start_date").alias("subscription_days"),
        month_diff(stop, "start_date").alias("subscription_months"),
        F.col("end_date").isNull().alias("is_active"),
        (F.col("status") == "churned").alias("is_churned"),
        (F.col("status") == "upgraded").alias("is_upgraded"),
    )


def stg_transactions(billing_txns: DataFrame) -> DataFrame:
    """Payment ledger with calendar buckets, recognised revenue and type flags (repeats kept)."""
    d = F.to_date("transaction_date")
    amount = round_half_away("amount", 2)
    return billing_txns.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        "customer_id",
        "subscription_id",
        d.alias("transaction_date"),
        F.trunc(d, "MM").alias("transaction_month"),
        F.trunc(d, "YEAR").alias("transaction_year"),
        amount.alias("amount"),
        "currency",
        "transaction_type",
        "status",
        F.when(F.col("status") == "success", amount).otherwise(F.lit(0.0)).alias("recognized_revenue"),
        F.col("transaction_type").isin("monthly_subscription", "annual_subscription").alias("is_subscription"),
        (F.col("transaction_type") == "churn").alias("is_churn"),
        (F.col("transaction_type") == "upgrade").alias("is_upgrade"),
        (F.col("status") == "failed").alias("is_failed"),
        (F.col("status") == "refunded").alias("is_refunded"),
    )


# Event classes and engagement weights; both test the stored event_type exactly (case and spaces count).
EVENT_DEPTH = {
    "login": "shallow", "dashboard_view": "shallow", "billing_viewed": "shallow",
    "report_generated": "medium", "export_csv": "medium", "share_report": "medium",
    "api_call": "deep", "integration_added": "deep", "feature_flag_used": "deep",
    "support_ticket": "support",
}
EVENT_WEIGHT = {
    "integration_added": 10, "api_call": 7, "feature_flag_used": 6, "report_generated": 5, "share_report": 5,
    "export_csv": 4, "dashboard_view": 3, "billing_viewed": 2, "login": 1, "support_ticket": -2,
}


def _lookup(col: str, mapping: dict, default):
    expr = None
    for k, v in mapping.items():
        expr = (F.when(F.col(col) == k, F.lit(v))) if expr is None else expr.when(F.col(col) == k, F.lit(v))
    return expr.otherwise(F.lit(default))


def stg_product_events(product_events: DataFrame) -> DataFrame:
    """Usage events with month/week buckets, depth class and engagement weight (repeats kept)."""
    d = F.to_date("event_date")
    return product_events.where(
        F.col("event_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("event_date").isNotNull()
    ).select(
        "event_id",
        "customer_id",
        F.lower(F.trim("event_type")).alias("event_type"),
        d.alias("event_date"),
        F.trunc(d, "MM").alias("event_month"),
        F.trunc(d, "WEEK").alias("event_week"),
        _lookup("event_type", EVENT_DEPTH, "other").alias("event_depth"),
        _lookup("event_type", EVENT_WEIGHT, 1).cast("int").alias("engagement_weight"),
    )


# ---------------------------------------------------------------------------------------- intermediate


def latest_subscription(stg_subs: DataFrame) -> DataFrame:
    """Per customer, the subscription with the latest start_date (ties: greatest subscription_id).

    A ``max`` over a struct whose leading fields are the ordering keys: an aggregation with map-side
    combine instead of a per-customer window.
    """
    latest = F.max(
        F.struct("start_date", "subscription_id", "plan_name", "billing_cycle", "mrr", "arr", "is_active")
    ).alias("s")
    return stg_subs.groupBy("customer_id").agg(latest).select(
        "customer_id",
        F.col("s.plan_name").alias("plan_name"),
        F.col("s.billing_cycle").alias("billing_cycle"),
        F.col("s.mrr").alias("mrr"),
        F.col("s.arr").alias("arr"),
        F.col("s.is_active").alias("sub_is_active"),
        F.col("s.start_date").alias("sub_start_date"),
    )


def _count_if(cond):
    return F.count(F.when(cond, 1))


def _dec(col):
    """Money as DECIMAL(38,2): values carry two decimals, so sums are exact and independent of row order."""
    return (F.col(col) if isinstance(col, str) else col).cast("decimal(38,2)")


def revenue_by_customer(stg_txns: DataFrame) -> DataFrame:
    ok_sub = F.col("is_subscription") & (F.col("status") == "success")
    return (
        stg_txns.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            _count_if(F.col("is_failed")).alias("failed_payments"),
            _count_if(F.col("is_refunded")).alias("refunded_payments"),
            F.sum(_dec("recognized_revenue")).cast("double").alias("ltv"),
            F.sum(F.when(F.col("is_subscription"), _dec("recognized_revenue"))).cast("double").alias("subscription_revenue"),
            F.min("transaction_date").alias("first_payment_date"),
            F.max(F.when(ok_sub, F.col("transaction_date"))).alias("last_payment_date"),
            (F.sum(F.when(ok_sub, _dec("recognized_revenue"))).cast("double") / F.count(F.when(ok_sub, F.col("recognized_revenue"))))
            .alias("avg_transaction_value"),
        )
    )


def engagement_by_customer(stg_events: DataFrame) -> DataFrame:
    """All-time engagement and that of the last 90 days per customer.

    Events are first added up per customer and day, which leaves few rows for both sets of figures. The 90 days end with the latest event of all
    customers, a one-row aggregate over one column.
    """
    cutoff = stg_events.agg(F.date_sub(F.max("event_date"), 90).alias("cutoff"))
    daily = stg_events.groupBy("customer_id", "event_date", "event_month").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("event_type") == "login").alias("logins"),
        _count_if(F.col("event_type") == "support_ticket").alias("tickets"),
        F.sum("engagement_weight").alias("weight"),
    )
    recent = F.col("event_date") >= F.col("cutoff")

    def last(column: str) -> F.Column:
        return F.sum(F.when(recent, F.col(column)))

    return daily.join(F.broadcast(cutoff)).groupBy("customer_id").agg(
        last("events").alias("total_events_90d"),
        _count_if(recent).alias("active_days_90d"),
        last("logins").alias("logins_90d"),
        last("tickets").alias("support_tickets_90d"),
        last("weight").alias("engagement_score_90d"),
        F.max(F.when(recent, F.col("event_date"))).alias("last_active_date"),
        F.sum("events").alias("total_events_all"),
        # At most one month for each month of the history.
        F.size(F.collect_set("event_month")).alias("active_months"),
        F.sum("weight").alias("engagement_score_all"),
        F.max("event_date").alias("last_event_date"),
    )


def int_customer_metrics(
    stg_cust: DataFrame, stg_subs: DataFrame, stg_txns: DataFrame, stg_events: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """One profile row per customer: account, latest subscription, payments and engagement."""
    rev = revenue_by_customer(stg_txns)
    joined = (
        stg_cust.drop("plan_name", "billing_cycle")
        .join(latest_subscription(stg_subs), "customer_id", "left")
        .join(rev, "customer_id", "left")
        .join(engagement_by_customer(stg_events), "customer_id", "left")
    )
    def z(c, t="bigint"):
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    asof = F.lit(as_of)
    ltv = F.coalesce(F.col("ltv"), F.lit(0.0))
    return joined.select(
        "customer_id", "company_name", "industry", "country", "company_size_segment", "signup_date",
        "signup_cohort", "churned_at", "is_churned", "days_as_customer", "months_as_customer", "csm",
        "acquisition_channel", "health_score", "nps_score", "seats", "employee_count",
        "plan_name", "billing_cycle", "mrr", "arr", "sub_is_active", "sub_start_date",
        z("total_transactions"), z("failed_payments"), z("refunded_payments"),
        ltv.alias("ltv"), z("subscription_revenue", "double"),
        "first_payment_date", "last_payment_date", z("avg_transaction_value", "double"),
        z("total_events_90d"), z("active_days_90d"), z("logins_90d"), z("support_tickets_90d"),
        z("engagement_score_90d"), "last_active_date",
        z("total_events_all"), z("active_months"), z("engagement_score_all"), "last_event_date",
        F.datediff(asof, "last_event_date").alias("days_since_last_event"),
        F.datediff(asof, "last_payment_date").alias("days_since_last_payment"),
        (F.coalesce(F.col("failed_payments"), F.lit(0)) >= 2).alias("has_payment_issues"),
        round_half_away(safe_div(ltv, F.col("months_as_customer")), 2).alias("avg_monthly_revenue"),
    )


def calendar_months(stg_txns: DataFrame) -> DataFrame:
    """Distinct transaction months: the calendar of the revenue waterfall."""
    return stg_txns.select(F.col("transaction_month").alias("month")).where(F.col("month").isNotNull()).distinct()


def customer_months(stg_subs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Live (customer, subscription, month) rows of paid subscriptions on the calendar.

    The calendar holds at most one row per month of the data's time span, so it is broadcast.
    """
    bounds = calendar.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    paid = stg_subs.where(F.col("mrr") > 0).crossJoin(F.broadcast(bounds))
    live = expand_live_months(paid, "start_date", "end_date", F.col("_lo"), F.col("_hi"))
    return live.join(F.broadcast(calendar), "month").select(
        "month", "customer_id", "subscription_id", "plan_name", "mrr"
    )


def mrr_movements(cust_months: DataFrame) -> DataFrame:
    """Classify each live row against the customer's previous live row (month, then subscription_id).

    The previous row is found without a window over a customer's whole history: inside one customer-month
    (the subscriptions live on that month start) a LAG gives the previous subscription; the first row of a
    customer-month takes the last row of the customer's previous live month, from a LAG over one aggregated row
    per customer and month - at most one row per calendar month, however many rows the customer has.
    """
    in_month = Window.partitionBy("customer_id", "month").orderBy("subscription_id")
    rows = cust_months.select(
        "*",
        F.lag("mrr").over(in_month).alias("_prev_in_month"),
        (F.row_number().over(in_month) == 1).alias("_first"),
    )
    per_month = cust_months.groupBy("customer_id", "month").agg(F.max_by("mrr", "subscription_id").alias("_last_mrr"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    prev_month = per_month.select(
        "customer_id", "month", F.lag("_last_mrr").over(by_month).alias("_prev_month_mrr")
    )
    joined = rows.join(prev_month, ["customer_id", "month"], "left")
    prev = F.when(F.col("_first"), F.col("_prev_month_mrr")).otherwise(F.col("_prev_in_month"))
    return joined.select(*cust_months.columns, prev.alias("prev_mrr")).withColumn(
        "mrr_type",
        F.when(F.col("prev_mrr").isNull(), "new")
        .when(F.col("mrr") > F.col("prev_mrr"), "expansion")
        .when(F.col("mrr") < F.col("prev_mrr"), "contraction")
        .otherwise("retained"),
    )


def int_monthly_revenue(stg_subs: DataFrame, stg_txns: DataFrame) -> DataFrame:
    """Monthly MRR waterfall with net new MRR, ARPU, growth and gross churn rate."""
    moves = mrr_movements(customer_months(stg_subs, calendar_months(stg_txns)))
    t = F.col("mrr_type")
    monthly = moves.groupBy("month").agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.sum(_dec("mrr")).cast("double").alias("total_mrr"),
        F.sum(F.when(t == "new", _dec("mrr"))).cast("double").alias("new_mrr"),
        F.sum(F.when(t == "expansion", _dec("mrr") - _dec("prev_mrr"))).cast("double").alias("expansion_mrr"),
        F.sum(F.when(t == "contraction", _dec("prev_mrr") - _dec("mrr"))).cast("double").alias("contraction_mrr"),
        F.sum(F.when(t == "retained", _dec("mrr"))).cast("double").alias("retained_mrr"),
        _count_if(t == "new").alias("new_customers"),
        _count_if(t == "expansion").alias("expanded_customers"),
        _count_if(t == "contraction").alias("contracted_customers"),
    )
    churn = (
        stg_subs.where(F.col("end_date").isNotNull() & (F.col("status") == "churned"))
        .groupBy(F.trunc("end_date", "MM").alias("month"))
        .agg(
            F.countDistinct("customer_id").alias("churned_customers"),
            (-F.sum(_dec("mrr"))).cast("double").alias("churn_mrr"),
        )
    )
    m = monthly.join(churn, "month", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    # One row per month of the calendar: a bounded, single-partition window is fine here.
    w = Window.orderBy("month")
    prev_total = F.lag("total_mrr").over(w)
    return m.select(
        "month",
        F.col("active_customers").cast("bigint").alias("active_customers"),
        z("total_mrr").alias("total_mrr"),
        round_half_away(z("total_mrr") * 12, 2).alias("total_arr"),
        z("new_mrr").alias("new_mrr"),
        z("expansion_mrr").alias("expansion_mrr"),
        z("contraction_mrr").alias("contraction_mrr"),
        z("retained_mrr").alias("retained_mrr"),
        z("churn_mrr").alias("churn_mrr"),
        (z("new_mrr") + z("expansion_mrr") - z("contraction_mrr") + z("churn_mrr")).alias("net_new_mrr"),
        F.col("new_customers").cast("bigint").alias("new_customers"),
        F.coalesce(F.col("churned_customers"), F.lit(0)).cast("bigint").alias("churned_customers"),
        F.col("expanded_customers").cast("bigint").alias("expanded_customers"),
        F.col("contracted_customers").cast("bigint").alias("contracted_customers"),
        round_half_away(z("total_mrr") / F.col("active_customers"), 2).alias("arpu"),
        round_half_away(safe_div(100.0 * (F.col("total_mrr") - prev_total), prev_total), 2).alias("mrr_growth_pct"),
        round_half_away(safe_div(100.0 * F.abs(z("churn_mrr")), prev_total), 2).alias("gross_churn_rate_pct"),
    )


# ------------------------------------------------------------------------------------------------ marts

def _rfm_segment_rule(r, f, m):
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
        .when((r >= 3) & (f <= 2), "Potential Loyalists")
        .when((r >= 4) & (f <= 2) & (m <= 2), "New Customers")
        .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
        .when((r <= 2) & (f <= 2) & (m >= 3), "Cant Lose Them")
        .when((r <= 2) & (f >= 2), "Hibernating")
        .otherwise("Lost")
    )


def mart_customer_360(metrics: DataFrame) -> DataFrame:
    """Customer metrics plus SQL-style RFM quintiles and segment, health tier, LTV tier and event rate.

    The profile is materialised once (reliable checkpoint): the rankings and the output all read it."""
    ensure_checkpoint_dir(metrics.sparkSession)
    metrics = metrics.checkpoint(eager=True)
    scores = tile_scores(
        metrics,
        {
            "r_score": ("days_since_last_event", False),
            "f_score": ("total_transactions", True),
            "m_score": ("ltv", True),
        },
        "customer_id",
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    h, e, fp = F.col("health_score"), F.col("engagement_score_90d"), F.col("failed_payments")
    health = (
        F.when((h >= 80) & (e >= 50) & (fp == 0), "Healthy")
        .when((h >= 60) & (e >= 20), "Neutral")
        .when((h < 60) | (F.col("days_since_last_event") > 30) | (fp >= 2), "At Risk")
        .otherwise("Neutral")
    )
    ltv = F.col("ltv")
    ltv_tier = F.when(ltv >= 50000, "Platinum").when(ltv >= 20000, "Gold").when(ltv >= 8000, "Silver").otherwise("Bronze")
    epm = F.when(
        F.col("active_months") > 0, round_half_away(F.col("total_events_all") / F.col("active_months"), 1)
    ).otherwise(F.lit(0.0))
    return metrics.join(scores, "customer_id", "left").select(
        *metrics.columns,
        r, f, m,
        round_half_away((r + f + m) / 3.0, 2).alias("rfm_score"),
        _rfm_segment_rule(r, f, m).alias("rfm_segment"),
        health.alias("health_tier"),
        ltv_tier.alias("ltv_tier"),
        epm.alias("events_per_month"),
    )


def active_customer_months(
    stg_cust: DataFrame, stg_subs: DataFrame, spine_start: dt.date = SPINE_START, spine_end: dt.date = SPINE_END
) -> DataFrame:
    """Distinct (customer_id, month) on the spine with any live subscription (any mrr), known customers only."""
    live = expand_live_months(stg_subs, "start_date", "end_date", F.lit(spine_start), F.lit(spine_end))
    return (
        live.select("customer_id", "month")
        .distinct()
        .join(stg_cust.select("customer_id", F.col("signup_cohort").alias("cohort_month")), "customer_id")
    )


def _cohort_activity(stg_cust, stg_subs, spine_start, spine_end, max_period):
    act = active_customer_months(stg_cust, stg_subs, spine_start, spine_end)
    return (
        act.groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .withColumn("period_number", month_diff("month", "cohort_month"))
        .where(F.col("period_number").between(0, max_period))
    )


def _finish_cohort(rows: DataFrame) -> DataFrame:
    # At most max_period + 1 rows per cohort: a bounded window.
    w = Window.partitionBy("cohort_month").orderBy("period_number")
    return rows.select(
        "cohort_month",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("period_number").cast("int").alias("period_number"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        round_half_away(
            safe_div(100.0 * F.col("active_customers"), F.col("cohort_size").cast("double")), 1
        ).alias("retention_rate"),
        (F.lag("active_customers").over(w) - F.col("active_customers")).cast("bigint").alias("churned_this_period"),
    )


def mart_cohort_analysis(
    stg_cust: DataFrame,
    stg_subs: DataFrame,
    spine_start: dt.date = SPINE_START,
    spine_end: dt.date = SPINE_END,
    max_period: int = 24,
) -> DataFrame:
    """Signup-cohort retention; cohort size = customers live on the cohort's first month start."""
    act = _cohort_activity(stg_cust, stg_subs, spine_start, spine_end, max_period)
    sizes = act.where(F.col("period_number") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return _finish_cohort(act.join(sizes, "cohort_month", "left"))


def cohort_retention_acquired(
    stg_cust: DataFrame,
    stg_subs: DataFrame,
    spine_start: dt.date = SPINE_START,
    spine_end: dt.date = SPINE_END,
    max_period: int = 24,
) -> DataFrame:
    """Signup-cohort retention whose denominator is every customer who signed up in the cohort month."""
    act = _cohort_activity(stg_cust, stg_subs, spine_start, spine_end, max_period)
    sizes = stg_cust.groupBy(F.col("signup_cohort").alias("cohort_month")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return _finish_cohort(act.join(sizes, "cohort_month", "left"))


def plan_monthly(
    stg_subs: DataFrame, spine_start: dt.date = SPINE_START, spine_end: dt.date = SPINE_END
) -> DataFrame:
    """Per spine month: MRR sum and distinct customers of each plan (null when the plan has no live row)."""
    live = expand_live_months(
        stg_subs.where(F.col("plan_name").isin(PLANS)), "start_date", "end_date", F.lit(spine_start), F.lit(spine_end)
    )
    per_plan = live.groupBy("month", "plan_name").agg(
        F.sum(_dec("mrr")).cast("double").alias("mrr"), F.countDistinct("customer_id").alias("customers")
    )
    cols = []
    for p in PLANS:
        cols.append(F.max(F.when(F.col("plan_name") == p, F.col("mrr"))).alias(f"{p.lower()}_mrr"))
    for p in PLANS:
        cols.append(F.max(F.when(F.col("plan_name") == p, F.col("customers"))).cast("bigint").alias(f"{p.lower()}_customers"))
    return per_plan.groupBy("month").agg(*cols)


def mart_revenue_summary(
    monthly: DataFrame, stg_subs: DataFrame, spine_start: dt.date = SPINE_START, spine_end: dt.date = SPINE_END
) -> DataFrame:
    """Monthly waterfall plus per-plan MRR and customers, quick ratio, cumulative MRR and 3-month average."""
    plans = plan_monthly(stg_subs, spine_start, spine_end)
    # One row per calendar month: bounded windows.
    w_cum = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_3 = Window.orderBy("month").rowsBetween(-2, Window.currentRow)
    denom = F.abs(F.col("churn_mrr")) + F.col("contraction_mrr")
    return monthly.join(F.broadcast(plans), "month", "left").select(
        *monthly.columns,
        *[f"{p.lower()}_mrr" for p in PLANS],
        *[f"{p.lower()}_customers" for p in PLANS],
        round_half_away(safe_div(F.col("new_mrr") + F.col("expansion_mrr"), denom), 2).alias("revenue_quick_ratio"),
        F.sum(_dec("total_mrr")).over(w_cum).cast("double").alias("cumulative_mrr"),
        F.round(F.avg(_dec("total_mrr")).over(w_3), 2).cast("double").alias("mrr_3mo_avg"),
    )


# ------------------------------------------------------------------------------------------- jobs


def staged(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four staging models over the raw tables in ``base_dir``."""
    return {
        "stg_customers": stg_customers(read_table(spark, base_dir, "accounts")),
        "stg_subscriptions": stg_subscriptions(read_table(spark, base_dir, "subscriptions")),
        "stg_transactions": stg_transactions(read_table(spark, base_dir, "billing_txns")),
        "stg_product_events": stg_product_events(read_table(spark, base_dir, "product_events")),
    }


def stg_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg_customers(read_table(spark, base_dir, "accounts"))


def stg_subscriptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg_subscriptions(read_table(spark, base_dir, "subscriptions"))


def stg_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg_transactions(read_table(spark, base_dir, "billing_txns"))


def stg_product_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg_product_events(read_table(spark, base_dir, "product_events"))


def int_customer_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = staged(spark, base_dir)
    return int_customer_metrics(s["stg_customers"], s["stg_subscriptions"], s["stg_transactions"], s["stg_product_events"])


def int_monthly_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = staged(spark, base_dir)
    return int_monthly_revenue(s["stg_subscriptions"], s["stg_transactions"])


def mart_customer_360_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mart_customer_360(int_customer_metrics_job(spark, base_dir))


def mart_cohort_analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = staged(spark, base_dir)
    return mart_cohort_analysis(s["stg_customers"], s["stg_subscriptions"])


def cohort_retention_acquired_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = staged(spark, base_dir)
    return cohort_retention_acquired(s["stg_customers"], s["stg_subscriptions"])


def calendar_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with at least one payment: the calendar of the revenue waterfall."""
    return calendar_months(stg_transactions(read_table(spark, base_dir, "billing_txns")))


def latest_subscription_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's current subscription (latest start, ties by greatest subscription id)."""
    return latest_subscription(stg_subscriptions(read_table(spark, base_dir, "subscriptions")))


def customer_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid subscription rows live on each calendar month start (the waterfall's input)."""
    s = staged(spark, base_dir)
    return customer_months(s["stg_subscriptions"], calendar_months(s["stg_transactions"]))


def mrr_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer-month detail of the waterfall: previous MRR and movement class of every live row."""
    s = staged(spark, base_dir)
    return mrr_movements(customer_months(s["stg_subscriptions"], calendar_months(s["stg_transactions"])))


def plan_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per spine month, MRR and distinct customers of each plan."""
    return plan_monthly(stg_subscriptions(read_table(spark, base_dir, "subscriptions")))


def mart_revenue_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = staged(spark, base_dir)
    return mart_revenue_summary(int_monthly_revenue(s["stg_subscriptions"], s["stg_transactions"]), s["stg_subscriptions"])


# ------------------------------------------------------------------------------------- model build

MODEL_LAYERS = [
    ("staging", ["stg_customers", "stg_subscriptions", "stg_transactions", "stg_product_events"]),
    ("intermediate", ["int_customer_metrics", "int_monthly_revenue"]),
    ("mart", ["mart_customer_360", "mart_cohort_analysis", "mart_revenue_summary"]),
]


#: What each model reads: raw tables or other models.
MODEL_INPUTS = {
    "stg_customers": ["accounts"],
    "stg_subscriptions": ["subscriptions"],
    "stg_transactions": ["billing_txns"],
    "stg_product_events": ["product_events"],
    "int_customer_metrics": ["stg_customers", "stg_subscriptions", "stg_transactions", "stg_product_events"],
    "int_monthly_revenue": ["stg_subscriptions", "stg_transactions"],
    "mart_customer_360": ["int_customer_metrics"],
    "mart_cohort_analysis": ["stg_customers", "stg_subscriptions"],
    "mart_revenue_summary": ["int_monthly_revenue", "stg_subscriptions"],
}


def model_builders(raw: dict[str, DataFrame], built: dict[str, DataFrame]) -> dict:
    return {
        "stg_customers": lambda: stg_customers(raw["accounts"]),
        "stg_subscriptions": lambda: stg_subscriptions(raw["subscriptions"]),
        "stg_transactions": lambda: stg_transactions(raw["billing_txns"]),
        "stg_product_events": lambda: stg_product_events(raw["product_events"]),
        "int_customer_metrics": lambda: int_customer_metrics(
            built["stg_customers"], built["stg_subscriptions"], built["stg_transactions"], built["stg_product_events"]
        ),
        "int_monthly_revenue": lambda: int_monthly_revenue(built["stg_subscriptions"], built["stg_transactions"]),
        "mart_customer_360": lambda: mart_customer_360(built["int_customer_metrics"]),
        "mart_cohort_analysis": lambda: mart_cohort_analysis(built["stg_customers"], built["stg_subscriptions"]),
        "mart_revenue_summary": lambda: mart_revenue_summary(built["int_monthly_revenue"], built["stg_subscriptions"]),
    }


def build_models(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Build every model in layer order, writing each to ``out_dir/<layer>/<model>`` and as a table.

    Downstream models read the written Parquet of their inputs, which also cuts the lineage between layers.
    A failing model raises, so no later model is written. Returns (model, layer, row_count).
    """
    raw = {n: read_table(spark, base_dir, n) for n in ("accounts", "subscriptions", "billing_txns", "product_events")}
    built: dict[str, DataFrame] = {}
    builders = model_builders(raw, built)
    counts = []
    for layer, models in MODEL_LAYERS:
        for model in models:
            frame, n = materialize(builders[model](), model, f"{out_dir.rstrip('/')}/{layer}/{model}")
            built[model] = frame
            counts.append((model, layer, n))
    return spark.createDataFrame(counts, "model string, layer string, row_count bigint")


def saas_model_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_models(spark, base_dir, output_root(spark, "revenue-warehouse"))
