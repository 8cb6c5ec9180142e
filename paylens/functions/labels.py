"""Human-readable number labels in the Indian style (lakh and crore).

Thresholds and suffixes: 1 crore = 1e7, 1 lakh = 1e5. Digits are grouped by
thousands with ',' and rounded half to even from the double value, as
``format_number`` does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _scaled(x: Column, div: float, places: int, suffix: str) -> Column:
    return F.concat(F.format_number(x / F.lit(div), places), F.lit(suffix))


def inr_compact(value: Column) -> Column:
    """'Rs ' then: >= 1e7 in crore with 2 decimals and ' Cr'; >= 1e5 in lakh with
    2 decimals and ' L'; else whole rupees. Thresholds apply to the absolute value."""
    x = value.cast("double")
    body = (
        F.when(F.abs(x) >= 1e7, _scaled(x, 1e7, 2, " Cr"))
        .when(F.abs(x) >= 1e5, _scaled(x, 1e5, 2, " L"))
        .otherwise(F.format_number(x, 0))
    )
    return F.concat(F.lit("Rs "), body)


def human_count(value: Column) -> Column:
    """>= 1e7 in crore (2 decimals, ' Cr'); >= 1e5 in lakh (2 decimals, ' L');
    >= 1e3 in thousands (1 decimal, ' K'); else whole. Thresholds on the absolute value."""
    x = value.cast("double")
    return (
        F.when(F.abs(x) >= 1e7, _scaled(x, 1e7, 2, " Cr"))
        .when(F.abs(x) >= 1e5, _scaled(x, 1e5, 2, " L"))
        .when(F.abs(x) >= 1e3, _scaled(x, 1e3, 1, " K"))
        .otherwise(F.format_number(x, 0))
    )


def inr_crore(value: Column, places: int = 2) -> Column:
    """'Rs <x / 1e7> Cr'."""
    return F.concat(F.lit("Rs "), _scaled(value.cast("double"), 1e7, places, " Cr"))


def inr_lakh_crore(value: Column) -> Column:
    """'Rs <x / 1e12> lakh crore' with 2 decimals."""
    return F.concat(F.lit("Rs "), _scaled(value.cast("double"), 1e12, 2, " lakh crore"))


def count_words(value: Column) -> Column:
    """By signed value: >= 1e9 'billion', >= 1e7 'Cr', >= 1e5 'lakh' (2 decimals), else whole."""
    x = value.cast("double")
    return (
        F.when(x >= 1e9, _scaled(x, 1e9, 2, " billion"))
        .when(x >= 1e7, _scaled(x, 1e7, 2, " Cr"))
        .when(x >= 1e5, _scaled(x, 1e5, 2, " lakh"))
        .otherwise(F.format_number(x, 0))
    )


# Label styles by name.
STYLES = {
    "inr_compact": inr_compact,
    "human_count": human_count,
    "inr_crore": inr_crore,
    "inr_lakh_crore": inr_lakh_crore,
    "count_words": count_words,
}


def display_table(df: DataFrame, styles: Mapping[str, str]) -> DataFrame:
    """Add a ``<column>_label`` text column for every ``column: style`` pair."""
    for col, style in styles.items():
        df = df.withColumn(f"{col}_label", STYLES[style](F.col(col)))
    return df
