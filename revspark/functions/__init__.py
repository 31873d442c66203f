"""Column expressions shared by the jobs."""

from revspark.functions.columns import (
    decision,
    month_diff,
    month_label,
    risk_level,
    round_half_away,
    safe_div,
)

__all__ = ["decision", "month_diff", "month_label", "risk_level", "round_half_away", "safe_div"]
