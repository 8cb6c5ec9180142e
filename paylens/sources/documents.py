"""Raw document listings: one row per delivered JSON file.

A listing has the shape Spark's ``binaryFile`` reader returns (path,
modification_time, length, content). This module turns it into located,
parsed documents and picks the delivery that feeds the warehouse for every
file key. Everything runs on executors; nothing is collected.

Stages, each a lazy DataFrame:

``read_listing``   fixed-schema scan plus the physical row identity
``locate``         section, state, year and quarter from the path
``parse``          UTF-8 check, JSON parse into a variant, payload and status
``choose_latest``  the newest usable delivery per file key, each exactly once
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"

# Every section of the delivery tree, grouped by the listing that carries it.
SECTIONS_BY_LISTING = {
    "aggregated_documents": ("aggregated/transaction", "aggregated/user", "aggregated/insurance"),
    "map_documents": ("map/transaction/hover", "map/user/hover", "map/insurance/hover"),
    "top_documents": ("top/transaction", "top/user"),
}
ALL_SECTIONS = tuple(s for group in SECTIONS_BY_LISTING.values() for s in group)
LISTING_OF_SECTION = {s: name for name, group in SECTIONS_BY_LISTING.items() for s in group}

FILE_KEY = ["section", "state", "year", "quarter"]

# <prefix>/<section>/country/india/state/<state>/<year>/<quarter>.json
_SECTION_ALT = "|".join(ALL_SECTIONS)
_PATH_RE = r"/(" + _SECTION_ALT + r")/country/india/state/([^/]+)/([^/]+)/([^/]+)\.json$"
_INT_TEXT = r"^[+-]?[0-9]+$"

# Parsing accepts what Python's json module accepts: NaN and Infinity literals,
# and duplicate object keys with the last one winning.
PARSE_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def enable_lenient_json(spark: SparkSession) -> None:
    """Session settings the parser relies on (duplicate keys: last wins)."""
    for key, value in PARSE_CONF.items():
        spark.conf.set(key, value)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Scan one listing with its fixed schema.

    ``src_file`` and ``src_row`` identify the physical row, so exact copies of a
    delivery (same path, same bytes) can be told apart and used once.
    """
    return spark.read.schema(LISTING_SCHEMA).parquet(path).select(
        "path",
        "modification_time",
        "length",
        "content",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )


def read_listings(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> DataFrame:
    """Union of several listings under ``source_dir`` (``<name>.parquet`` each)."""
    frames = [read_listing(spark, f"{source_dir.rstrip('/')}/{n}.parquet") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def locate(listing: DataFrame) -> DataFrame:
    """Add section, state, year and quarter from the path.

    Keeps only paths of the delivery tree whose year and quarter folders are
    integer text; stray folders such as ``latest`` or files such as
    ``notes.json`` are not documents of any file key.
    """
    p = F.col("path")
    section = F.regexp_extract(p, _PATH_RE, 1)
    year_txt = F.regexp_extract(p, _PATH_RE, 3)
    quarter_txt = F.regexp_extract(p, _PATH_RE, 4)
    return (
        listing.withColumn("section", section)
        .withColumn("state", F.regexp_extract(p, _PATH_RE, 2))
        .withColumn("_y", year_txt)
        .withColumn("_q", quarter_txt)
        .where((F.col("section") != "") & F.col("_y").rlike(_INT_TEXT) & F.col("_q").rlike(_INT_TEXT))
        .withColumn("year", F.col("_y").try_cast("int"))
        .withColumn("quarter", F.col("_q").try_cast("int"))
        .where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
        .drop("_y", "_q")
    )


def _payload(doc: Column) -> Column:
    """The root's ``data`` member when it has one, else the root itself."""
    return F.coalesce(F.try_variant_get(doc, "$.data", "variant"), doc)


def _is_filled_object(v: Column) -> Column:
    return F.coalesce(F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0, F.lit(False))


# Stands behind the text of a document while it is parsed. The parser stops after the
# first complete value; only a text that is one value leaves this as the second element.
_END = "end of document"


def _with_document(df: DataFrame, content: str = "content") -> DataFrame:
    """Add ``_doc``, the parsed JSON root as a variant; null when the bytes are not
    exactly one JSON value in UTF-8.

    The parse sits in a one-element generator, so the optimizer cannot copy the
    expression into every filter or projection that reads the document.
    """
    text = F.col(content).cast("string")
    closed = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    whole = F.when(F.is_valid_utf8(text), F.from_json(closed, "variant", {"allowSingleQuotes": "false"}))
    one_value = (F.try_variant_get("_all", "$[1]", "string") == _END) & F.try_variant_get("_all", "$[2]", "variant").isNull()
    root = F.when(one_value, F.try_variant_get("_all", "$[0]", "variant"))
    return df.select("*", F.explode(F.array(whole)).alias("_all")).select("*", F.explode(F.array(root)).alias("_doc")).drop("_all")


def parse(located: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Parse each document and classify it.

    ``status`` is ``corrupt`` when the bytes are not UTF-8 JSON (zero bytes,
    truncated, invalid UTF-8), ``empty`` when the payload is null, not an
    object or an empty object, and ``ok`` otherwise.
    """
    out = _with_document(located).withColumn("payload", _payload(F.col("_doc")))
    out = out.withColumn(
        "status",
        F.when(F.col("_doc").isNull(), F.lit("corrupt"))
        .when(_is_filled_object(F.col("payload")), F.lit("ok"))
        .otherwise(F.lit("empty")),
    ).drop("_doc")
    if not keep_payload:
        out = out.drop("payload")
    return out


def choose_latest(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """The delivery of every file key that feeds the warehouse, with its payload:
    the newest usable one, ties to the greatest path.

    Returns section, state, year, quarter, path, modification_time and payload.
    Each document is read and parsed once. The aggregate keeps one delivery per
    key in every task before the exchange, so superseded deliveries and
    copies are not shuffled, however often a key was delivered.
    """
    enable_lenient_json(spark)
    usable = parse(locate(listing)).where(F.col("status") == "ok")
    newest = F.max_by(F.struct("path", "modification_time", "payload"), F.struct("modification_time", "path"))
    return usable.groupBy(*FILE_KEY).agg(newest.alias("_d")).select(*FILE_KEY, "_d.path", "_d.modification_time", "_d.payload")
