"""DuckDB statements that state independently what the SQL-expressible jobs return.

Each ``sql/<name>.sql`` file may read the raw tables and the models it depends on by name; :func:`statement`
inlines those models as common table expressions, so the result runs against nothing but the raw tables
registered as views. The test suite compares every job with its statement.
"""

from __future__ import annotations

from importlib import resources

# Models each statement reads, besides the raw tables.
DEPENDS: dict[str, list[str]] = {
    "int_customer_metrics": ["stg_customers", "stg_subscriptions", "stg_transactions", "stg_product_events"],
    "int_monthly_revenue": ["stg_subscriptions", "stg_transactions"],
    "cohort_activity": ["stg_customers", "stg_subscriptions"],
    "mart_cohort_analysis": ["cohort_activity"],
    "cohort_retention_acquired": ["cohort_activity"],
    "mart_revenue_summary": ["int_monthly_revenue", "stg_subscriptions"],
    "mart_customer_360": ["int_customer_metrics"],
    "calendar_months": ["stg_transactions"],
    "latest_subscription": ["stg_subscriptions"],
    "customer_months": ["calendar_months", "stg_subscriptions"],
    "mrr_movements": ["customer_months"],
    "plan_monthly": ["stg_subscriptions"],
    "rfm_scores": ["int_customer_metrics"],
    "rfm_profile": ["rfm_scores"],
    "segment_summary": ["rfm_profile"],
    "top_opportunities": ["rfm_profile"],
    "segment_kpis": ["rfm_profile"],
    "mrr_by_industry": ["int_customer_metrics"],
    "churn_features": ["int_customer_metrics"],
    "risk_factors_rules": ["int_customer_metrics"],
    "retention_curve": ["mart_cohort_analysis"],
    "retention_matrix": ["mart_cohort_analysis"],
    "cohort_ltv": ["retention_curve", "int_customer_metrics"],
    "cohort_size_trend": ["mart_cohort_analysis"],
    "month12_retention": ["mart_cohort_analysis"],
    "cohort_kpis": ["retention_curve", "mart_cohort_analysis"],
    "executive_kpis": ["mart_revenue_summary"],
    "net_revenue_retention": ["stg_subscriptions"],
    "drift_status": ["drift_history", "score_stats"],
    "mrr_trend_24m": ["mart_revenue_summary"],
    "latest_waterfall": ["mart_revenue_summary"],
    "plan_mix": ["mart_revenue_summary"],
    "mrr_series": ["mart_revenue_summary"],
    "linear_daily": ["mrr_series"],
    "growth_rates": ["mrr_series"],
    "forecast_linear": ["linear_daily"],
    "forecast_naive": ["growth_rates"],
    "scenario_daily": ["linear_daily", "growth_rates"],
    "forecast_scenarios": ["scenario_daily"],
    "forecast_horizons": ["linear_daily", "scenario_daily"],
    "history_with_forecast": ["mrr_series", "linear_daily"],
    "behavioral_features": ["velocity_rows"],
    "fraud_by_category": ["scored_log"],
    "fraud_by_country": ["scored_log"],
    "score_stats": ["scored_log"],
    "fraud_kpis": ["scored_log"],
    "score_histogram": ["scored_log"],
    "score_trend": ["scored_log"],
    "fraud_alert_feed": ["scored_log"],
    "batch_decisions": ["scored_log"],
    "batch_score_summary": ["scored_log"],
    "risk_level_counts": ["scored_log"],
    "score_buckets": ["scored_log"],
    "classifier_metrics": ["scored_log"],
    "threshold_sweep": ["scored_log"],
    "evaluation_report": ["scored_log"],
    "performance_by_window": ["scored_log"],
    "score_ks": ["scored_log"],
    "blend_weight_search": ["scored_log"],
    "histogram_quantile": ["scored_log"],
    "stream_risk_rates": ["distinct_scores"],
    "stream_score_hist": ["distinct_scores"],
    "stream_kpis": ["distinct_scores"],
}


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files("revspark.plans").joinpath("sql").iterdir() if p.name.endswith(".sql")
    )


def _text(name: str) -> str:
    return resources.files("revspark.plans").joinpath("sql", f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)
    return seen


def statement(name: str) -> str:
    """Self-contained DuckDB statement for ``name``."""
    deps = _order(name, [])
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
