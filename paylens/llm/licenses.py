"""License notices in text, also with small errors, and where they stand.

A notice may be written with up to ``edits`` wrong, missing or extra characters, but the license's own name in
it has to be right, up to one character of a long one. Split into one
piece more than that, at least one piece of it must still be there unchanged. So plain
searches for the pieces find every candidate, and only the text around them goes
to the regex library, which verifies the number of edits and gives the exact span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import ID, TEXT, in_batches, read_table, text_bytes


class Notice(NamedTuple):
    label: str
    phrase: str
    edits: int = 0
    name: str = ""


#: Names of licenses, as whole words without errors.
NAMES = (Notice("mit", "mit license"), Notice("apache", "apache license"), Notice("gpl", "general public license"))
#: Telling parts of well-known notices, in plain words.
NOTICES = (
    Notice("apache", "licensed under the apache license", 3, "apache"),
    Notice("mit", "released under the mit license", 3, "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("gpl", "under the terms of the gnu general public license", 4, "gnu general public"),
    Notice("gpl", "gnu general public license", 2, "gnu general public"),
    Notice("lgpl", "gnu lesser general public license", 3, "lesser"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("mpl", "subject to the terms of the mozilla public license", 4, "mozilla"),
    Notice("cc", "creative commons attribution", 2, "creative commons"),
    Notice("cc", "licensed under cc by", 1, "cc by"),
)

#: Names from this length on may have one wrong character; a shorter one would be taken for another's.
LONG_NAME = 6
#: Everything but 0-9, a-z and what is beyond ASCII separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else 32 for b in range(256))
SPAN = pa.struct([("label", pa.string()), ("phrase", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32()), ("found", pa.string())])
FOUND = pa.schema([(ID, pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(SPAN))])


def search_for(notice: Notice) -> tuple[list[tuple[int, bytes]], regex.Pattern, regex.Pattern]:
    """The pieces with their places in the phrase, the pattern that verifies, and that of the name."""
    phrase = f" {notice.phrase} ".encode() if not notice.edits else notice.phrase.encode()
    n = notice.edits + 1
    cuts = [len(phrase) * i // n for i in range(n + 1)]
    bounded = rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(phrase, literal_spaces=True), notice.edits) if notice.edits else regex.escape(phrase, literal_spaces=True)
    name = rb"(?:^|(?<= ))(?:%b){e<=%d}(?:$|(?= ))" % (regex.escape(notice.name.encode(), literal_spaces=True), len(notice.name) >= LONG_NAME)
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], regex.compile(bounded), regex.compile(name if notice.name else b"")


def places(text: bytes, notice: Notice, search: tuple[list[tuple[int, bytes]], regex.Pattern, regex.Pattern]) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of a notice in words that single spaces divide, one before and one after the text.

    Exact phrases are found wherever they stand; of spans with errors that
    overlap, the first stays.
    """
    pieces, pattern, name = search
    length = len(notice.phrase)
    if not notice.edits:
        at = text.find(pieces[0][1])
        while at >= 0:
            if match := pattern.match(text, at):
                yield match.start() + 1, match.end() - 1, 0
            at = text.find(pieces[0][1], at + 1)
        return
    starts = set()
    for offset, piece in pieces:
        at = text.find(piece)
        while at >= 0:
            starts.add(at - offset)
            at = text.find(piece, at + 1)
    done = 0
    for start in sorted(starts):
        low = max(start - notice.edits - 1, done - 1, 0)
        if low > start + notice.edits:
            continue
        match = pattern.search(text, low, min(len(text), start + length + 2 * notice.edits + 2))
        if match and name.search(match[0]):
            yield match.start(), match.end(), sum(match.fuzzy_counts)
            done = match.end()


def scan(text: bytes, notices: Sequence[Notice], searches: Sequence[tuple] | None = None) -> tuple[int, list[dict]]:
    """The number of words of a text and the notices in it, in order. ``searches``: those for the notices, if made before."""
    searches = searches or [search_for(n) for n in notices]
    words = text.lower().translate(WORD_BYTES).split()
    plain = b" " + b" ".join(words) + b" "
    spans = []
    for notice, search in zip(notices, searches, strict=True):
        word = at = 0
        for start, end, edits in places(plain, notice, search):
            word, at = word + plain.count(b" ", at, start), start
            found = plain[start:end]
            spans.append({"label": notice.label, "phrase": notice.phrase, "first_word": word - 1, "last_word": word - 1 + found.strip().count(b" "), "edits": edits, "found": found.decode(errors="replace")})
    return len(words), sorted(spans, key=lambda s: (s["first_word"], s["last_word"], s["phrase"]))


def find_licenses(docs: DataFrame, notices: Sequence[Notice] = NAMES + NOTICES) -> DataFrame:
    """(doc_id, n_words, spans) of every row.

    A span has its label and phrase, its first and last word (from 0), the number
    of edits and the words found. Texts are lower-cased (A-Z); null counts as empty. Rows
    that repeat a doc_id are searched each on its own. An empty table gives an empty result. Only doc_id and text are read.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        searches = [search_for(n) for n in notices]
        for batch in batches:
            for ident, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                yield ident, *scan(text.as_py(), notices, searches)

    span = "struct<label string, phrase string, first_word long, last_word long, edits int, found string>"
    return docs.select(F.col(ID).cast("long"), text_bytes()).mapInArrow(lambda b: in_batches(rows(b), FOUND), f"{ID} long, n_words long, spans array<{span}>")


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that each document names or cites, how often it names one, and how exact the best citation is."""
    found = find_licenses(read_table(spark, source_dir, "documents").select(ID, TEXT))
    named = F.filter("spans", lambda s: s["phrase"].isin([n.phrase for n in NAMES]) & (s["edits"] == 0))
    listed = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    exact = F.transform("spans", lambda s: 1 - s["edits"] / F.length(s["phrase"]))
    return found.withColumn("named", named).select(
        ID, "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(F.transform("named", lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform("named", lambda s: s["first_word"])).alias("last_word"),
        listed("named").alias("base_labels"), listed("spans").alias("labels"),
        F.coalesce(F.array_max(exact), F.lit(0.0)).alias("score"),
    )
