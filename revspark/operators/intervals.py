"""Month-interval expansion: the Spark form of a half-open range join between periods and a month calendar.

A literal theta join ``calendar.month >= start AND calendar.month < end`` plans as a broadcast nested-loop
join. Instead every period is expanded into exactly the month starts it covers (bounded by the calendar's
first and last month, so open-ended periods do not run to the far future), which keeps the work linear in
the output and lets a later equi-join or aggregation use ordinary hash partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN_END = dt.date(2099, 12, 31)


def first_month_start_on_or_after(d: Column) -> Column:
    """The first 1st-of-month that is >= d."""
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "MM"), 1))


def expand_live_months(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    first_month: Column,
    last_month: Column,
    month_col: str = "month",
) -> DataFrame:
    """One row per period and month start m with start <= m < coalesce(end, open end) and
    first_month <= m <= last_month.

    ``first_month``/``last_month`` are date expressions (literals, or columns of a joined one-row bounds
    table). Periods that cover no month start in range produce no rows (``sequence`` is never called with
    start > stop).
    """
    start = F.col(start_col)
    end = F.coalesce(F.col(end_col), F.lit(OPEN_END))
    lo = F.greatest(first_month_start_on_or_after(start), first_month)
    hi = F.least(F.trunc(F.date_sub(end, 1), "MM"), last_month)
    return (
        periods.where(lo <= hi)
        .withColumn(month_col, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))))
    )
