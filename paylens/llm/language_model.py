"""N-gram language model in a log-frequency Bloom filter.

Counts of words and of word pairs are rounded to powers of two. An n-gram of level q is put into the filter q times,
as (n-gram, 1) to (n-gram, q); its count is read back by probing upwards until a level is missing. The
filter has a fixed size, so every worker gets a whole copy however large the corpus is. Each
n-gram belongs to one segment of the filter by its hash, so segments are counted and filled in
parallel; where a segment would get too full, it leaves out its rarest level first. Such a
segment is also stored with all its levels. A segment with all levels has the same bits in either place, as many as its
entries need, so a text's score doesn't depend on where they are read. N-grams that the workers'
copy leaves open are looked up there, where all questions to a segment meet it.

Beside the model's score stands an exact one: unigrams with one added to every count. Its most frequent words are
looked up in a table of fixed size, all others in a join with the counts of the whole corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import ID, TEXT, in_batches, read_table, staged, text_bytes

#: Size of the workers' copy of the filter at most, in bits: 64 MB.
MAX_BITS = 1 << 29
PROBES = 4
#: Bits for each entry; with four probes, one in forty absent n-grams seems present.
BITS_PER_ENTRY = 8
#: Tokens whose n-grams one segment holds, about.
SEGMENT_TOKENS = 1 << 20
#: Words that every worker knows the exact count of.
COMMON_WORDS = 1 << 18
#: Weight of pairs against single words.
PAIR_WEIGHT = 0.3
#: Tokens that a task handles at once.
CHUNK = 400_000
#: Stands for the end of a text. No word contains white space.
END = b"\n"
#: Stands for a level that the workers' copy of the filter leaves open.
OPEN = 255

#: Questions to segments have the first three columns, chunks all but the second and third.
ASKED = pa.schema([
    ("row", pa.int64()), ("segment", pa.int64()), ("grams", pa.binary()),
    ("ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("tokens", pa.binary()), ("words", pa.list_(pa.binary())), ("levels", pa.binary()),
])
ANSWERS = pa.schema([("row", pa.int64()), ("segment", pa.int64()), ("levels", pa.binary())])

ODD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
START = np.uint64(1)
#: The bits of a byte in the order of numpy's packbits.
LEFT_BIT = np.array([128, 64, 32, 16, 8, 4, 2, 1], np.uint8)


class Chunk(NamedTuple):
    """Some documents' tokens: each the number of a distinct word."""

    ids: list
    lengths: np.ndarray
    tokens: np.ndarray
    words: list[bytes]

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))

    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def grams(self) -> np.ndarray:
        """Every distinct word, then every token's pair with the one before."""
        hashes = self.hashes()
        return np.r_[grams(hashes), grams(hashes[self.tokens], before_each(self, hashes))]


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    """Tokens of (id, text) rows: lower-cased words between ASCII white space, then one end."""
    # A new word gets the next number.
    fresh = lambda: ([], [], [], defaultdict(count().__next__), 0)
    ids, lengths, tokens, words, size = fresh()

    def done() -> Chunk:
        return Chunk(ids, np.array(lengths, np.int64), np.concatenate(tokens), list(words))

    for batch in batches:
        for ident, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            said = text.as_py().lower().split()
            said.append(END)
            ids.append(ident)
            lengths.append(len(said))
            tokens.append(np.fromiter(map(words.__getitem__, said), np.int32, len(said)))
            size += len(said)
            if size >= CHUNK:
                yield done()
                ids, lengths, tokens, words, size = fresh()
    if ids:
        yield done()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def grams(hashes: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Hashes of single words, or of pairs with the word before."""
    return mixed(hashes * ODD) if before is None else mixed(hashes * ODD + mixed(before + ODD))


def before_each(chunk: Chunk, hashes: np.ndarray) -> np.ndarray:
    before = np.r_[START, hashes[chunk.tokens[:-1]]]
    before[chunk.starts()] = START
    return before


def levels(counts: np.ndarray) -> np.ndarray:
    """1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(float))[1]


def count_of(level: np.ndarray) -> np.ndarray:
    """The middle of the counts of a level; 0 stays 0."""
    return np.where(level > 0, (3 * 2.0 ** (level - 1) - 1) / 2, 0.0)


def places(gram: np.ndarray, level: int, bits: int | np.ndarray, probe: int) -> np.ndarray:
    """Where a probe of (n-gram, level) falls in its segment of so many bits, under 2**32."""
    x = mixed(gram + np.uint64((level * PROBES + probe) * int(ODD) % 2**64))
    return ((x >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)).astype(np.int64)


def least_level(level: np.ndarray, bits: int) -> int:
    """The lowest level that a segment has room for together with all higher ones."""
    entries = np.bincount(level, level, minlength=2)
    room = np.cumsum(entries[::-1])[::-1] * BITS_PER_ENTRY <= bits
    return int(np.argmax(room[1:])) + 1 if room[1:].any() else len(room)


def fill_segment(gram: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A segment's bits. Whole levels go in, the most frequent first, as long as there is room."""
    level = levels(counts)
    least = least_level(level, bits)
    filled = np.zeros(bits, bool)
    for q in range(1, level.max(initial=0) + 1):
        for probe in range(PROBES):
            filled[places(gram[level >= max(q, least)], q, bits, probe)] = True
    return np.packbits(filled).tobytes()


def segment_of(gram: np.ndarray, segments: int) -> np.ndarray:
    return (gram >> np.uint64(32)).astype(np.int64) * segments >> 32


def runs(x: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = np.flatnonzero(np.r_[True, x[1:] != x[:-1], True]) if len(x) else x
    return zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)


def read_levels(bits: np.ndarray, starts: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """The level of each n-gram in a filter, 0 if it isn't there: probed upwards until a bit is missing.

    ``starts`` has the first byte of each segment, and the end of the last.
    """
    segment = segment_of(gram, len(starts) - 1)
    base, size = starts[segment] * 8, np.diff(starts)[segment].astype(np.uint64) * np.uint64(8)
    found, ahead, level = np.zeros(len(gram), np.int64), np.arange(len(gram)), 1
    while len(ahead) and level < 64:
        for probe in range(PROBES):  # what misses a bit is not looked up further
            at = base[ahead] + places(gram[ahead], level, size[ahead], probe)
            ahead = ahead[bits[at >> 3] & LEFT_BIT[at & 7] != 0]
        found[ahead] = level
        level += 1
    return found


class Model(NamedTuple):
    """Exact counts of all tokens as a table, their sum and number, and the filter.

    ``starts`` has the first byte of each segment of ``bits`` and the end, ``least`` the lowest level that it holds, 0 where it holds
    all. ``whole`` has the other segments with all levels, as (segment, whole).
    """

    counts: DataFrame
    total: int
    distinct: int
    texts: int
    bits: np.ndarray
    starts: np.ndarray
    least: np.ndarray
    whole: DataFrame


def token_counts(texts: DataFrame) -> DataFrame:
    """(token, n) over all texts; the end of a text is a token."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch([pa.array(chunk.words, pa.binary()), pa.array(np.bincount(chunk.tokens))], names=["token", "n"])

    return texts.mapInArrow(counted, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _gram_blocks(batches: Iterable[pa.RecordBatch], segments: int) -> Iterator[tuple]:
    """(segment, n-grams, their counts) with equal ones of several chunks put together."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def blocks() -> Iterator[tuple]:
        gram, counts = merged(*map(np.concatenate, zip(*held, strict=True)))
        segment = segment_of(gram, segments)
        for a, b in runs(segment):
            yield int(segment[a]), gram[a:b].tobytes(), counts[a:b].tobytes()

    for chunk in chunks(batches):
        hashes = chunk.hashes()
        pairs = grams(hashes[chunk.tokens], before_each(chunk, hashes))
        held += [(grams(hashes), np.bincount(chunk.tokens).astype(np.uint32)), (pairs, np.ones(len(pairs), np.uint32))]
        if sum(len(g) for g, _ in held) > 8 * CHUNK:
            yield from blocks()
            held.clear()
    if held:
        yield from blocks()


def merged(gram: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct n-gram with the sum of its counts as uint64, in order."""
    order = np.argsort(gram)
    gram, counts = gram[order], counts[order]
    first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    return gram[first], np.add.reduceat(counts, first, dtype=np.uint64)


def learn_model(docs: DataFrame, max_bits: int = MAX_BITS) -> Model:
    """Count the tokens, words and pairs of all texts. Null texts count as empty; without any text, all counts are 0."""
    texts = docs.select(F.lit(0).alias("any"), text_bytes().alias("content"))
    counts = staged(token_counts(texts))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_texts = (counts.where(F.col("token") == F.lit(END)).select("n").first() or [0])[0]
    segments = max(1, -(-total // SEGMENT_TOKENS))
    most = max(64, max_bits // segments // 8 * 8)  # bits of a segment in the workers' copy
    schema = pa.schema([("segment", pa.int64()), ("gram", pa.binary()), ("counts", pa.binary())])

    def filled(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        gram, sums = merged(np.frombuffer(b"".join(group["gram"]), np.uint64), np.frombuffer(b"".join(group["counts"]), np.uint64))
        level = levels(sums)
        whole = fill_segment(gram, sums, max(64, -(-BITS_PER_ENTRY * int(level.sum()) // 8) * 8))
        if len(whole) * 8 <= most:
            return pd.DataFrame({"segment": [key[0]], "bits": [whole], "least": [0], "whole": [None]})
        return pd.DataFrame({"segment": [key[0]], "bits": [fill_segment(gram, sums, most)], "least": [least_level(level, most)], "whole": [whole]})

    blocks = texts.mapInArrow(lambda b: in_batches(_gram_blocks(b, segments), schema), "segment long, gram binary, counts binary")
    filters = staged(blocks.groupBy("segment").applyInPandas(filled, "segment long, bits binary, least int, whole binary"))
    bits, least = [bytes(8)] * segments, np.zeros(segments, np.int64)
    for r in filters.select("segment", "bits", "least").toLocalIterator():  # max_bits in all
        bits[r.segment], least[r.segment] = bytes(r.bits), r.least
    starts = np.cumsum([0, *map(len, bits)])
    whole = filters.where("least > 0").select("segment", "whole")
    return Model(counts, int(total), int(distinct), int(n_texts), np.frombuffer(b"".join(bits), np.uint8), starts, least, whole)


def common_counts(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The counts of the most frequent words, at most so many.

    Words are taken by whole eighths of a power of two of their count. A histogram of these
    says where to stop, so no task has to gather the leading words of all others.
    """
    step = F.floor(F.log2("n") * 8)
    taken = least = 0
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # at most 504 rows
        taken += r["count"]
        if taken > most:
            least = r.step + 1
            break
    taken = counts.where(step >= least).toArrow()
    return dict(zip(taken["token"].to_pylist(), taken["n"].to_pylist(), strict=True))


def _questions(batches: Iterable[pa.RecordBatch], bits: np.ndarray, starts: np.ndarray, least: np.ndarray) -> Iterator[tuple]:
    """Every chunk with the levels that the workers' copy tells, and its other n-grams by segment."""
    row = TaskContext.get().partitionId() << 33
    for chunk in chunks(batches):
        gram = chunk.grams()
        level = read_levels(bits, starts, gram)
        still = level < least[segment_of(gram, len(least))]
        level[still] = OPEN
        asked = np.unique(gram[still])
        segment = segment_of(asked, len(least))
        for a, b in runs(segment):
            yield row, int(segment[a]), asked[a:b].tobytes(), None, None, None, None, None
        yield row, None, None, chunk.ids, chunk.lengths.tobytes(), chunk.tokens.tobytes(), chunk.words, level.astype(np.uint8).tobytes()
        row += len(chunk.ids)


def _answers(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Levels for all questions. Rows are sorted by segment, and its bits come first, with a null row."""
    bits = np.zeros(0, np.uint8)
    for batch in batches:
        rows, segment, content = batch.column(0).to_pylist(), batch.column(1).to_numpy(), batch.column(2)
        for a, b in runs(segment):
            if rows[a] is None:
                bits, a = np.frombuffer(content[a].as_py(), np.uint8), a + 1
            asked = content[a:b].to_pylist()
            found = read_levels(bits, np.array([0, len(bits)]), np.frombuffer(b"".join(asked), np.uint64)).astype(np.uint8).tobytes()
            end = 0
            for row, grams_asked in zip(rows[a:b], asked, strict=True):
                start, end = end, end + len(grams_asked) // 8
                yield row, int(segment[a]), found[start:end]


def _with_all_levels(texts: DataFrame, model: Model, copy: Callable[[], np.ndarray]) -> DataFrame:
    """Chunks of (id, text) rows with ``found``: the levels of their open n-grams, by segment."""
    starts, least = model.starts, model.least
    asked = staged(texts.mapInArrow(
        lambda b: in_batches(_questions(b, copy(), starts, least), ASKED),
        "row long, segment long, grams binary, ids array<long>, lengths binary, tokens binary, words array<binary>, levels binary",
    ))
    segments = model.whole.select(F.lit(None).cast("long").alias("row"), "segment", F.col("whole").alias("grams"))
    met = segments.unionByName(asked.where("segment IS NOT NULL").select("row", "segment", "grams")).repartition("segment").sortWithinPartitions("segment", F.asc_nulls_first("row"))
    answers = met.mapInArrow(lambda b: in_batches(_answers(b), ANSWERS), "row long, segment long, levels binary")
    found = answers.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("segment", "levels"))).alias("found"))
    return asked.where("segment IS NULL").drop("segment", "grams").join(found.select("row", "found.levels").withColumnRenamed("levels", "found"), "row", "left")


def score_texts(docs: DataFrame, model: Model, common_words: int = COMMON_WORDS) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every row, scores as log10 probabilities of the whole text.

    base_score adds one to every exact count. score mixes what the filter says of each
    word and of its pair with the word before. Null texts count as empty: one end.
    Rows that repeat a doc_id are scored each on its own. An empty table gives an empty result. Only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((common_counts(model.counts, common_words), model.bits))  # both of bounded size
    starts, texts, size = model.starts, model.texts, model.total + model.distinct + 1

    def scored(chunk: Chunk, level: np.ndarray, row: int) -> Iterator[pa.RecordBatch]:
        common = shared.value[0]
        n, at = len(chunk.ids), chunk.starts()
        exact = np.fromiter((common.get(w, 0) for w in chunk.words), np.int64, len(chunk.words))[chunk.tokens]
        # The model: counts from the filter.
        word, pair = np.split(count_of(level), [len(chunk.words)])
        context = np.r_[0.0, word[chunk.tokens[:-1]]]
        context[at] = texts
        single = (word[chunk.tokens] + 1) / size
        weight = np.where(context > 0, PAIR_WEIGHT, 0.0)
        score = np.log10(weight * np.minimum(1, pair / np.maximum(context, 1)) + (1 - weight) * single)
        rows = np.arange(row, row + n)
        yield pa.record_batch([
            pa.array(rows), pa.array(chunk.ids, pa.int64()), pa.array([END + str(r).encode() for r in rows.tolist()], pa.binary()), pa.array(chunk.lengths),
            pa.array(np.add.reduceat((exact > 0).astype(np.int64), at)), pa.array(np.add.reduceat(np.where(exact > 0, np.log10(exact + 1.0), 0.0), at)), pa.array(np.add.reduceat(score, at)),
        ], names=names)
        # Words without a common count are counted in the join.
        rare = np.flatnonzero(exact == 0)
        owner = np.repeat(rows, chunk.lengths)[rare]
        nothing = pa.nulls(len(rare), pa.int64())
        yield pa.record_batch([pa.array(owner), nothing, pa.array(chunk.words, pa.binary()).take(pa.array(chunk.tokens[rare])), nothing, nothing, pa.nulls(len(rare), pa.float64()), pa.nulls(len(rare), pa.float64())], names=names)

    def at_once(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for chunk in chunks(batches):
            yield from scored(chunk, read_levels(shared.value[1], starts, chunk.grams()), row)
            row += len(chunk.ids)

    def after_answers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                r = batch.slice(i, 1).to_pylist()[0]
                chunk = Chunk(r["ids"], np.frombuffer(r["lengths"], np.int64), np.frombuffer(r["tokens"], np.int32), r["words"])
                level = np.frombuffer(r["levels"], np.uint8).astype(np.int64)
                still = level == OPEN
                if still.any():
                    _, place = np.unique(chunk.grams()[still], return_inverse=True)
                    level[still] = np.frombuffer(b"".join(r["found"]), np.uint8)[place]
                yield from scored(chunk, level, r["row"])

    names = ["row", ID, "token", "n_tokens", "n_known", "logs", "score"]
    schema = f"row long, {ID} long, token binary, n_tokens long, n_known long, logs double, score double"
    said = docs.select(F.col(ID).cast("long"), text_bytes())
    if model.least.any():
        parts = _with_all_levels(said, model, lambda: shared.value[1]).mapInArrow(after_answers, schema)
    else:
        parts = said.mapInArrow(at_once, schema)
    # A row that stands for a document has a token of its own, which no count matches.
    known = parts.join(model.counts, "token", "left")
    n_known = F.sum(F.coalesce("n_known", F.when(F.col("n") > 0, 1), F.lit(0)))
    logs = F.sum(F.coalesce("logs", F.log10(F.col("n") + 1), F.lit(0.0)))
    return known.groupBy("row").agg(F.max(ID).alias(ID), F.max("n_tokens").alias("n_tokens"), n_known.alias("n_known"), logs.alias("logs"), F.max("score").alias("score")).select(
        ID, "n_tokens", "n_known", (F.col("logs") - F.col("n_tokens") * float(np.log10(size))).alias("base_score"), "score"
    )


def held_out() -> Column:
    """Whether a document is kept from training: a seventh of all, by its id."""
    return F.coalesce(F.crc32(F.col(ID).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is under a model of the corpus that has not seen a seventh of it."""
    docs = read_table(spark, source_dir, "documents").select(ID, TEXT)
    model = learn_model(docs.where(~held_out()))
    return score_texts(docs, model).select(ID, held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
