"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_away(col: Column | str, digits: int = 0) -> Column:
    """Round a double half away from zero on its binary value: sign(x)·floor(|x|·10^d + 0.5)/10^d.

    Spark's ``round`` goes through the decimal string of the double (1.005 → 1.01); this form works on the
    stored binary value (1.005 → 1.0), the usual behaviour of SQL engines on DOUBLE.
    """
    x = _c(col).cast("double")
    p = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * p + 0.5) / p


def month_diff(end: Column | str, start: Column | str) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end`` (Jan 31 → Feb 1 is 1)."""
    e, s = _c(end), _c(start)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def safe_div(num: Column, den: Column) -> Column:
    """num/den, null when den is null or 0 (never raises under ANSI mode)."""
    return F.when(den != 0, num / den)


def month_label(col: Column | str, year_digits: int = 4) -> Column:
    """English three-letter month and year, e.g. 'Mar 2023' or 'Mar 23'."""
    return F.date_format(_c(col), "MMM yyyy" if year_digits == 4 else "MMM yy")


# Risk-level cut points of a fraud score: below 0.3 LOW, below 0.5 MEDIUM, below 0.8 HIGH, else CRITICAL.
RISK_LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
FRAUD_THRESHOLD = 0.5
DECLINE_THRESHOLD = 0.8


def risk_level(score: Column | str) -> Column:
    s = _c(score)
    return (
        F.when(s < 0.3, "LOW").when(s < 0.5, "MEDIUM").when(s < 0.8, "HIGH").otherwise("CRITICAL")
    )


def decision(score: Column | str) -> Column:
    """APPROVE below the fraud threshold, REVIEW below the decline threshold, else DECLINE."""
    s = _c(score)
    return F.when(s < FRAUD_THRESHOLD, "APPROVE").when(s < DECLINE_THRESHOLD, "REVIEW").otherwise("DECLINE")
