"""Period filters and period-ordered series operators.

Time is an integer (year, quarter) pair. Series operators work on data already
aggregated to periods (or to a group and its periods), which the calendar
bounds, so their ordered windows stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_filter(df: DataFrame, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Independent optional equality filters; None or 0 means no filter."""
    if year:
        df = df.where(F.col("year") == year)
    if quarter:
        df = df.where(F.col("quarter") == quarter)
    return df


def latest_period_value(df: DataFrame, grain: str = "quarter") -> Column:
    """Scalar subquery: the greatest (year, quarter) pair, or the greatest year."""
    if grain == "year":
        return df.agg(F.max("year")).scalar()
    return df.agg(F.max(F.struct("year", "quarter"))).scalar()


def latest_period(df: DataFrame, grain: str = "quarter") -> DataFrame:
    """Rows of the latest quarter (compared as a pair) or of the latest year."""
    if grain not in ("quarter", "year"):
        raise ValueError(f"grain must be quarter or year, not {grain!r}")
    if grain == "year":
        return df.where(F.col("year") == latest_period_value(df, "year"))
    return df.where(F.struct("year", "quarter") == latest_period_value(df, "quarter"))


def first_last_year(df: DataFrame) -> tuple[Column, Column]:
    """Scalar subqueries for the smallest and largest year of ``df``."""
    return df.agg(F.min("year")).scalar(), df.agg(F.max("year")).scalar()


def previous(value: str, order: Sequence[str], partition: Sequence[str] = ()) -> Column:
    """The value of the previous row in ``order`` (a missing period is bridged)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.lag(value).over(w)


def trailing_mean(value: str, order: Sequence[str], n: int) -> Column:
    """Mean of this row and up to ``n - 1`` previous rows, as double."""
    w = Window.orderBy(*order).rowsBetween(-(n - 1), 0)
    return F.avg(F.col(value).cast("double")).over(w)


def running_total(value: str, order: Sequence[str]) -> Column:
    """Sum of this row and all earlier rows."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(value).over(w)
