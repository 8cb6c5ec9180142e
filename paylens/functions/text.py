"""Text cleaning expressions, all built from Spark's JVM-side functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when names are stripped: Unicode white space
# plus the four ASCII information separators, which Python's str.strip also removes.
_EDGE_SPACE = r"^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"

# The text as consecutive pieces, each a run of non-letters followed by a run of
# letters; the first letter of each piece is the one that follows a non-letter.
_PIECE = r"(\P{L}*)(\p{L}*)"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, "(?U)" + _EDGE_SPACE, "")


def title_case(col: Column) -> Column:
    """Upper-case every letter that follows a non-letter (or starts the text) and
    lower-case every other letter; Unicode-aware.

    Spark's ``initcap`` only capitalises after spaces, so ``o'neil`` would stay
    ``O'neil``; this gives ``O'Neil`` and ``24Th``.
    """
    gaps = F.regexp_extract_all(col, F.lit(_PIECE), 1)
    words = F.regexp_extract_all(col, F.lit(_PIECE), 2)
    cased = F.zip_with(
        gaps,
        words,
        lambda gap, word: F.concat(gap, F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 1 << 30))),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def clean_district(col: Column) -> Column:
    """District name as stored in the warehouse: every lower-case ``" district"``
    removed, outer white space stripped, then title-cased."""
    return title_case(strip_space(F.replace(col, F.lit(" district"), F.lit(""))))


def district_entry(col: Column) -> Column:
    """The district that a stored name stands for: some deliveries spell it with ``" District"`` behind it."""
    return strip_space(F.regexp_replace(col, r" District\z", ""))
