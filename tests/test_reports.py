"""Display texts and logged drift checks on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revspark.plans import drift, revenue_kpis

KPI = "mrr double, active_customers long, arpu double, mrr_growth_pct double, gross_churn_rate_pct double, revenue_quick_ratio double, churn_ok boolean, quick_ratio_ok boolean"


@pytest.mark.parametrize("value,text", [
    (0.0, "$0"), (869.5, "$870"), (999.9, "$1000"), (1000.0, "$1.0K"), (3449.9, "$3.4K"), (999_999.0, "$1000.0K"), (1_250_000.0, "$1.25M"),
])
def test_money_text(spark, value, text):
    assert spark.range(1).select(revenue_kpis.money_text(F.lit(value))).first()[0] == text


def test_kpi_cards(spark):
    rows = revenue_kpis.kpi_cards(spark.createDataFrame([(1_254_000.0, 12345, 1520.0, -2.13, 1.25, 4.1, True, True)], KPI)).collect()
    assert [tuple(r) for r in rows] == [
        (1, "Monthly Recurring Revenue", "$1.25M", "▼ 2.1% MoM", False),
        (2, "Active Customers", "12,345", "ARPU: $1.5K/mo", True),
        (3, "Gross Churn Rate", "1.3%", "Target: <3.0%", True),
        (4, "Revenue Quick Ratio", "4.10x", "Healthy if > 4x", True),
    ]
    assert revenue_kpis.kpi_cards(spark.createDataFrame([], KPI)).count() == 0


def test_drift_history_and_status(spark):
    day = dt.datetime(2024, 12, 1)
    schema = "check_id string, checked_at timestamp, n_reference long, n_current long, results array<struct<column:string,method:string,score:double>>"
    entries = [("b", "wasserstein", float("inf")), ("a", "wasserstein", float("nan")), ("c", "wasserstein", None), ("d", "wasserstein", 0.1)]
    checks = spark.createDataFrame([("k1", day, 5, 6, entries), ("k3", day, None, None, None), ("k2", day, 1, 1, [])], schema)
    rows = drift.drift_history(checks).collect()
    assert [(r.check_id, r.column, r.drifted) for r in rows] == [
        ("k3", None, None), ("k2", None, None), ("k1", "a", False), ("k1", "b", True), ("k1", "c", False), ("k1", "d", True),
    ]
    assert {(r.check_id, r.columns_checked, r.drift_share, r.drift_detected) for r in rows} == {("k1", 4, 0.5, True), ("k2", 0, 0.0, False), ("k3", 0, 0.0, False)}
    scored = spark.createDataFrame([], "model_version string, fraud_score double")
    status = drift.drift_status(checks, scored).first()
    assert (status.check_count, status.check_id, status.columns_checked, status.score_count, status.score_mean, status.fraud_rate) == (3, "k3", 0, 0, None, 0.0)
    status = drift.drift_status(checks.limit(0), scored).collect()
    assert [(r.check_count, r.check_id, r.drift_detected) for r in status] == [(0, None, None)]
