"""Flatten the chosen documents of each section into the warehouse tables.

Every builder takes the chosen deliveries (see
:func:`paylens.sources.documents.choose_latest`) and returns one table in its
declared schema. They are generators and projections only: no shuffle.

Measure rules shared by all facts: a measure absent from its object is 0,
JSON numbers and numeric text convert, and a row with a null, non-numeric,
NaN or negative measure, or one too large for its column, is dropped (zero is
kept). :func:`rejected` lists the measures behind each dropped row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.numeric import as_count, as_money, json_measure, keep_clean, rejection
from paylens.functions.text import clean_district
from paylens.schemas import conform, schema_of
from paylens.sources.documents import LISTING_OF_SECTION

_K = ["state", "year", "quarter"]


class Fact(NamedTuple):
    """Where a table's rows lie in the documents of its section.

    ``listed`` is the payload's member with one element per row: an array, or an
    object whose keys are the names. Without it, the document is the only element.
    ``holder`` is the path from an element to the object with the measures.
    """

    section: str
    listed: str | None
    holder: str
    measures: dict[str, str]
    name: tuple[str, str, str | None] | None = None
    keyed: bool = False


_MONEY = {"txn_count": "count", "txn_amount": "amount"}
_POLICIES = {"policy_count": "count", "premium_amount": "amount"}
_USERS = {"registered_users": "registeredUsers", "app_opens": "appOpens"}

# name: the table's column, the element's field, and what an absent field gives.
# Only the first entry of a list of instruments or metrics counts.
FACT_SOURCES = {
    "agg_transaction": Fact("aggregated/transaction", "transactionData", "$.paymentInstruments[0]", _MONEY, ("category", "name", None)),
    "agg_user": Fact("aggregated/user", None, "$.aggregated", _USERS),
    "agg_user_device": Fact("aggregated/user", "usersByDevice", "$", {"user_count": "count"}, ("brand", "brand", None)),
    "agg_insurance": Fact("aggregated/insurance", "transactionData", "$.paymentInstruments[0]", _POLICIES),
    "map_transaction": Fact("map/transaction/hover", "hoverDataList", "$.metric[0]", _MONEY, ("district", "name", "")),
    "map_user": Fact("map/user/hover", "hoverData", "$", _USERS, ("district", "name", ""), keyed=True),
    "map_insurance": Fact("map/insurance/hover", "hoverDataList", "$.metric[0]", _POLICIES, ("district", "name", "")),
    "top_transaction_district": Fact("top/transaction", "districts", "$.metric", _MONEY, ("district", "entityName", "")),
    "top_transaction_pincode": Fact("top/transaction", "pincodes", "$.metric", _MONEY, ("pincode", "entityName", "")),
    "top_user_pincode": Fact("top/user", "pincodes", "$", {"registered_users": "registeredUsers"}, ("pincode", "name", "")),
}


def _text(obj: Column, field: str, absent: str | None) -> Column:
    value = F.try_variant_get(obj, f"$.{field}", "string")
    if absent is None:
        return value
    raw = F.try_variant_get(obj, f"$.{field}", "variant")
    return F.when(raw.isNull(), F.lit(absent)).otherwise(value)


def _elements(docs: DataFrame, fact: Fact, *kept: str) -> DataFrame:
    """One row per element: the file key, the columns ``kept``, ``name`` (null without one), ``item`` and ``held``,
    the object with the measures. A null or absent list has no elements."""
    docs = docs.where(F.col("section") == fact.section)
    if fact.listed is None:
        rows = docs.select(*_K, *kept, F.lit(None).cast("string").alias("name"), F.col("payload").alias("item"))
    elif fact.keyed:
        rows = docs.select(*_K, *kept, F.explode(F.try_variant_get("payload", f"$.{fact.listed}", "map<string,variant>")).alias("name", "item"))
    else:
        rows = docs.select(*_K, *kept, F.explode(F.try_variant_get("payload", f"$.{fact.listed}", "array<variant>")).alias("item"))
        rows = rows.withColumn("name", _text(F.col("item"), *fact.name[1:]) if fact.name else F.lit(None).cast("string"))
    if fact.name and fact.name[0] == "district":
        rows = rows.withColumn("name", clean_district(F.col("name")))
    return rows.withColumn("held", F.try_variant_get("item", fact.holder, "variant"))


def build_fact(docs: DataFrame, table: str, *kept: str) -> DataFrame:
    """The rows of a fact table, in its declared schema, followed by the columns ``kept`` of their documents."""
    fact, types = FACT_SOURCES[table], {f.name: f.dataType.typeName() for f in schema_of(table)}
    names = [F.col("name").alias(fact.name[0])] if fact.name else []
    if table == "agg_user_device":
        # The fraction as given (0 if absent), rounded to four places and not cleaned further.
        absent = F.try_variant_get("item", "$.percentage", "variant").isNull()
        given = F.try_variant_get("item", "$.percentage", "string").try_cast("decimal(38,10)")
        names.append(F.when(absent, F.lit(0)).otherwise(given).try_cast("decimal(8,4)").alias("percentage"))
    # Each step uses the one before several times. The one-element generator keeps the optimizer from copying
    # all of them into the filter, where every measure would be read from its document dozens of times.
    rows = _elements(docs, fact, *kept).select(*_K, *kept, *names, *(json_measure(F.col("held"), field).alias(c) for c, field in fact.measures.items()))
    measures = [(as_count if types[c] == "long" else as_money)(F.col(c)).alias(c) for c in fact.measures]
    rows = rows.select(*(c for c in rows.columns if c not in fact.measures), F.inline(F.array(F.struct(*measures))))
    return conform(rows.where(keep_clean(*fact.measures)), table, *kept)


def rejected(docs: DataFrame, table: str) -> DataFrame:
    """(table_name, state, year, quarter, item, measure, reason, raw_value): every measure
    that keeps an element out of the table."""
    fact, types = FACT_SOURCES[table], {f.name: f.dataType.simpleString() for f in schema_of(table)}
    found = F.array(*(
        F.struct(F.lit(c).alias("measure"), rejection(F.col("held"), field, types[c]).alias("reason"), F.try_variant_get("held", f"$.{field}", "string").alias("raw_value"))
        for c, field in fact.measures.items()
    ))
    rows = _elements(docs, fact).select(F.lit(table).alias("table_name"), *_K, F.col("name").alias("item"), F.explode(found).alias("bad"))
    return rows.where("bad.reason IS NOT NULL").select("table_name", *_K, "item", "bad.*")


def dim_state(registry: DataFrame) -> DataFrame:
    """State lookup, one row per registry row, columns as they are."""
    return conform(registry, "dim_state")


# Calendar months of each quarter number.
QUARTER_MONTHS = {1: "Jan-Mar", 2: "Apr-Jun", 3: "Jul-Sep", 4: "Oct-Dec"}


def dim_date(agg_transaction_rows: DataFrame) -> DataFrame:
    """Every distinct year of the transaction facts paired with every distinct
    quarter of them (pairs absent from the facts included).

    The two domains are collected into one aggregate row and exploded, so the
    pairing never needs a join; both are bounded by the calendar, not the data.
    """
    months = F.create_map(*[F.lit(x) for kv in QUARTER_MONTHS.items() for x in kv])
    domains = agg_transaction_rows.agg(
        F.collect_set("year").alias("ys"), F.collect_set("quarter").alias("qs"), F.min("year").alias("y0")
    )
    pairs = domains.select(F.explode("ys").alias("year"), "qs", "y0").select(
        "year", F.explode("qs").alias("quarter"), "y0"
    )
    out = pairs.select(
        "year",
        "quarter",
        F.format_string("Q%d %d", "quarter", "year").alias("quarter_label"),
        F.try_element_at(months, F.col("quarter")).alias("period_months"),
        ((F.col("year") - F.col("y0")) * 4 + F.col("quarter") - 1).alias("period_index"),
    )
    return conform(out, "dim_date")


FACT_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {table: partial(build_fact, table=table) for table in FACT_SOURCES}

# The listing that carries each fact's section.
FACT_LISTING = {table: LISTING_OF_SECTION[fact.section] for table, fact in FACT_SOURCES.items()}

# The section whose documents feed each fact.
FACT_SECTION = {table: fact.section for table, fact in FACT_SOURCES.items()}
