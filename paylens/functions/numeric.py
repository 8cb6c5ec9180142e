"""Numeric helpers: measure coercion from JSON values, safe ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any count or rupee amount; text that does not fit is not a number.
_WIDE = "decimal(38,10)"


def json_measure(obj: Column, field: str) -> Column:
    """Numeric value of ``obj.field`` as a wide decimal.

    A field absent from its object is 0. JSON numbers and numeric text convert.
    A JSON null, text that is not a number, NaN or infinity give null, which marks
    the row for dropping (see :func:`keep_clean`). ``obj`` itself being null counts
    as an empty object, so every field is absent.
    """
    raw = F.try_variant_get(obj, f"$.{field}", "variant")
    text = F.try_variant_get(obj, f"$.{field}", "string")
    return (
        F.when(raw.isNull(), F.lit(0).cast(_WIDE))
        .when(F.is_variant_null(raw), F.lit(None).cast(_WIDE))
        .otherwise(text.try_cast(_WIDE))
    )


def rejection(obj: Column, field: str, type_name: str) -> Column:
    """Why ``obj.field`` is no measure of the given column type: ``null``, ``not a number``,
    ``negative`` or ``too large``, judged before any rounding; null if it is one."""
    raw = F.try_variant_get(obj, f"$.{field}", "variant")
    text = F.try_variant_get(obj, f"$.{field}", "string")
    exact, rough = text.try_cast(_WIDE), text.try_cast("double")
    # Beyond the wide decimal, a finite double still tells a number from other text.
    number = exact.isNotNull() | (rough.isNotNull() & ~F.isnan(rough) & (F.abs(rough) < float("inf")))
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(raw), "null")
        .when(~F.coalesce(number, F.lit(False)), "not a number")
        .when(F.coalesce(exact < 0, rough < 0), "negative")
        .when(exact.isNull() | exact.try_cast(type_name).isNull(), "too large")
    )


def as_count(value: Column) -> Column:
    """Whole-number measure (bigint). A negative value becomes null before it could
    round to zero, and so does one that does not fit."""
    return F.when(value >= 0, value.try_cast("bigint"))


def as_money(value: Column) -> Column:
    """Rupee amount with two decimals, rounded half away from zero; null as in :func:`as_count`."""
    return F.when(value >= 0, value.try_cast("decimal(20,2)"))


def keep_clean(*measures: str) -> Column:
    """Row filter: every measure present and not negative (zero is kept)."""
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.col(m).isNotNull() & (F.col(m) >= 0)
    return cond


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, places: int) -> Column:
    """``100 * num / den`` as double, rounded half away from zero; null when the
    denominator is zero or null."""
    return F.round(F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double")), places)


def growth_pct(cur: Column, prev: Column, places: int) -> Column:
    """``100 * (cur - prev) / prev`` rounded half away from zero; null without a base."""
    return pct(cur - prev, prev, places)


def safe_pct(num: Column, den: Column, places: int = 2) -> Column:
    """Percentage for display cards: like :func:`pct`, but 0.0 instead of null
    when the denominator is zero or missing."""
    return F.coalesce(pct(num, den, places), F.lit(0.0))
