"""Allow and block rules for URLs, carried over to addresses that lead to the same page.

Every step is a DataFrame operation. Rules name a host with its subdomains and the start of a
path; the longest that fits decides. Addresses without a rule of their own
take over the decision of their aliases: whatever redirects, canonical links and mere
spelling join, over any number of steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import read_table, staged
from paylens.llm.components import connected_components


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Query parameters that only count visits.
TRACKING = "utm_[a-z]+|gclid|fbclid"


def _after_scheme(url: Column) -> Column:
    """What follows the first ://, or an empty string."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The host, A-Z in lower case; empty for null and for what has no ://."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _without_dots(path: Column) -> Column:
    """A path with its . and .. steps taken."""
    step = lambda taken, s: F.when(s == "..", F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))).when(s == ".", taken).otherwise(F.concat(taken, F.array(s)))
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.when(F.instr(path, "/.") > 0, F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/")).otherwise(path)


def plain_address(url: Column) -> Column:
    """A URL's canonical spelling: no scheme, fragment, tracking parameter or dots for folders, and its host in lower case."""
    rest = F.concat(_without_dots(path_of(url)), F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)?", 1))
    bare = F.regexp_replace(F.regexp_replace(rest, rf"(?<=[?&])(?:{TRACKING})=[^&]*(?:&|$)", ""), "[?&]$", "")
    return F.when(F.length(host_of(url)) > 0, F.concat(host_of(url), bare))


def resolved(target: Column, page: Column) -> Column:
    """The full URL that a link leads to from a page; null for other schemes without ``//``, such as mailto."""
    scheme, path = F.substring_index(page, "://", 1), path_of(page)
    site = F.concat(scheme, F.lit("://"), host_of(page))
    folder = F.when(F.instr(path, "/") > 0, F.regexp_extract(path, "^.*/", 0)).otherwise("/")
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .when(target.startswith("#"), page)
        .otherwise(F.concat(site, folder, target))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """(one, other): plain addresses that a page's redirect or canonical link joins."""
    html = F.coalesce("html", F.lit(""))
    tags = F.concat(
        F.regexp_extract_all(html, F.lit(r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"), 0),
        F.regexp_extract_all(html, F.lit(r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"), 0),
    )
    target = F.regexp_extract("tag", r"(?i)(?:\bhref\s*=\s*[\"']?|\burl\s*=\s*[\"']?)([^\"'\s>]+)", 1)
    linked = pages.where(F.col("url").isNotNull()).select("url", F.explode(tags).alias("tag")).select("url", target.alias("target"))
    return linked.where("target != ''").select(plain_address(F.col("url")).alias("one"), plain_address(resolved(F.col("target"), F.col("url"))).alias("other"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(url, host, path, rule, verdict) of every distinct url.

    A rule fits its host and all subdomains where the path starts with its own; the longest
    wins, and of equally long ones an allowing one. Without a fitting rule, a URL is blocked if an alias is
    blocked by a rule and none is allowed by one, else allowed. A null URL, or one without
    ``://``, has no host, path, rule or alias. ``links`` holds plain addresses; rules judge these too, whether
    ``urls`` has them or not. An empty table gives an empty result.
    """
    spark = urls.sparkSession
    given = urls.select("url").distinct().select("url", plain_address(F.col("url")).alias("address"), F.lit(True).alias("given"))
    ends = given.select("address").unionByName(links.select(F.explode(F.array("one", "other")).alias("address")))
    bare = ends.where("address IS NOT NULL").distinct().select(F.concat(F.lit("://"), "address").alias("url"), "address", F.lit(False).alias("given"))
    judged = given.unionByName(bare).select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "address", "given")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    table = spark.createDataFrame([(r.host.lower(), r.path, r.verdict, r.host + r.path) for r in rules], "suffix string, start string, ruled string, rule string")
    fitting = judged.select("url", "path", F.explode(suffixes).alias("suffix")).join(table, "suffix").where(F.col("path").startswith(F.col("start")))
    longest = fitting.groupBy(F.col("url").alias("fitted")).agg(F.max_by(F.struct("rule", "ruled"), F.struct(F.length("rule"), F.col("ruled") == "allow", "rule")).alias("own"))
    judged = staged(judged.join(longest, F.col("url") == F.col("fitted"), "left").select("url", "host", "path", "address", "given", "own.rule", "own.ruled"))
    groups = connected_components(links, "one", "other")
    grouped = judged.where("address IS NOT NULL").join(groups, F.col("address") == F.col("node"), "left").withColumn("alias_group", F.coalesce("component", "address"))
    spread = grouped.groupBy("alias_group").agg(F.bool_or(F.col("ruled") == "block").alias("blocked"), F.bool_or(F.col("ruled") == "allow").alias("allowed"))
    passed_on = grouped.where("given AND ruled IS NULL").join(spread.where("blocked AND NOT coalesce(allowed, false)"), "alias_group").select("url", F.lit("block").alias("taken"))
    return judged.where("given").join(passed_on, "url", "left").select("url", "host", "path", "rule", F.coalesce("ruled", "taken", F.lit("allow")).alias("verdict"))


def filter_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) of every page; rows that share a URL share its verdict."""
    known = judge_urls(pages, alias_links(pages), rules).withColumnRenamed("url", "known_url")
    return pages.select("page_id", "url").join(known, F.col("url").eqNullSafe(F.col("known_url"))).drop("known_url")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each crawled page may be used, and the rule that says so."""
    return filter_pages(read_table(spark, source_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")
