"""Collocations: phrases whose words stand together more often than chance explains.

Phrases are counted length by length. A phrase can only be frequent if both phrases that are
one word shorter are, so each pass over the texts skips all others, and what tasks send stays
small. A filter of fixed size tells tasks which phrases were frequent; it may let rare ones
through, never the reverse, and the counts themselves are exact.

The counts then form two sorted streams. In prefix order, a phrase meets the counts of the
words it begins with; in suffix order, of those it ends with. Spark's sort-merge join reads
a stream and the table of counts side by side, so no table of phrases is held in memory. The
same joins show which phrases always continue in a longer one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshortage.llm.tables import materialize

_FILTER_BITS = 25
_PAGE_BITS = 15  # bits of one bitmap that Spark builds
_MIX = np.uint64(0x9E3779B97F4A7C15)
# A byte that no UTF-8 text contains marks the end of a piece.
_BREAK = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b".,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _BREAK)


def _pieces(text: bytes, size: int) -> Iterator[bytes]:
    """Plain text in lower case, very long texts cut between pieces."""
    text = text.translate(_PLAIN)
    while len(text) > size and (end := text.find(_BREAK, size)) >= 0:
        yield text[:end]
        text = text[end + 1:]
    yield text


def _slots(lang: str, words: pa.Array) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang)
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()], dtype=np.uint64)


def _phrase_slots(words: np.ndarray, length: int) -> np.ndarray:
    """The filter slot of the phrase of ``length`` words that starts at each word."""
    slots = words
    for at in range(1, length):
        slots = slots[:-1] * _MIX + words[at:]
    slots = (slots ^ slots >> np.uint64(32)) * _MIX
    return slots >> np.uint64(64 - _FILTER_BITS)


def _count(lang: str, texts: list[bytes], length: int, frequent: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases of ``length`` words in ``texts`` and how often each occurs.

    Left out are phrases that hold a shorter one which is not in the filter ``frequent``.
    """
    text = _BREAK.join(texts).replace(_BREAK, b" " + _BREAK + b" ")
    tokens = pa.array(text.split(), pa.binary()).dictionary_encode()
    codes, words = tokens.indices.to_numpy().astype(np.int64), tokens.dictionary
    inside = codes != (pc.index(words, pa.scalar(_BREAK, pa.binary())).as_py() if len(words) else -1)
    if length == 1:
        distinct, counts = np.unique(codes[inside], return_counts=True)
        return words.take(pa.array(distinct)), counts
    if len(codes) < length:
        return pa.array([], pa.binary()), codes[:0]
    slots = _phrase_slots(_slots(lang, words)[codes], length - 1)
    known = (frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    starts = known[:-1] & known[1:]
    for at in range(length):
        starts &= inside[at:at + len(starts)]
    starts = np.flatnonzero(starts)
    group, columns = codes[starts], [np.arange(len(words))]
    for at in range(1, length):
        distinct, group, counts = np.unique(group * len(words) + codes[starts + at], return_inverse=True, return_counts=True)
        before, last = np.divmod(distinct, len(words))
        columns = [c[before] for c in columns] + [last]
    return pc.binary_join_element_wise(*[words.take(pa.array(c)) for c in columns], pa.scalar(b" ", pa.binary())), counts


def _phrase_counts(rows: DataFrame, length: int, frequent: np.ndarray | None, chunk_bytes: int) -> DataFrame:
    """``lang``, ``phrase`` and its count ``f`` over all texts, for phrases that may be frequent."""
    shared = rows.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                phrases, counts = _count(lang, texts, length, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "f"])
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in _pieces(text.as_py(), chunk_bytes):
                    held[lang].append(part)
                    size += len(part)
                    if size > chunk_bytes:
                        yield from flush()
                        held, size = defaultdict(list), 0
        yield from flush()
    counted = rows.mapInArrow(count, "lang string, phrase binary, f bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _filter_of(counts: DataFrame, length: int) -> np.ndarray:
    """A bitmap of 2^25 bits with the slots of all phrases in ``counts``."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_phrase_slots(_slots(lang, pa.array(phrase.split(b" "))), length)[0]
                     for lang, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, dtype=np.int64))], ["slot"])
    pages = (counts.select("lang", "phrase").mapInArrow(slots, "slot bigint")
             .groupBy(F.shiftright("slot", _PAGE_BITS).alias("page"))
             .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit((1 << _PAGE_BITS) - 1))).alias("bits")))
    out = np.zeros((1 << _FILTER_BITS - _PAGE_BITS, 1 << _PAGE_BITS - 3), np.uint8)
    for page in pages.collect():  # 1,024 pages of 4 kB at most
        out[page["page"]] = np.frombuffer(page["bits"], np.uint8)
    return out.ravel()


def _divide(counts: DataFrame) -> DataFrame:
    """Every phrase at each of its cuts, with the counts ``l`` and ``r`` of both parts."""
    words, cut = F.split("phrase", " "), F.col("k")
    cuts = counts.where(F.size(words) > 1).select(
        "lang", "phrase", F.col("f").alias("a"), F.size(words).alias("length"), words.alias("words"),
        F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "length", "k", F.array_join(F.slice("words", 1, cut), " ").alias("head"),
                       F.array_join(F.slice("words", cut + 1, F.col("length")), " ").alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):  # prefix order, then suffix order
        stream = counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
        cuts = cuts.join(stream.hint("merge"), ["lang", part])
    return cuts


def score() -> Column:
    """``1000 a n / (l r)``, rounded down; the products may need more than 64 bits."""
    exact = lambda c: f"cast({c} as decimal(19, 0))"
    return F.expr(f"(1000BD * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")


def find_collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 5,
                      min_count: int = 100, top: int = 2_000, chunk_bytes: int = 16_000_000) -> DataFrame:
    """The ``top`` phrases of every language by how much more often they occur than by chance.

    A phrase has 2 to ``longest`` words, A-Z in lower case, without ``.,;:!?`` or a line end
    between them, and occurs at least ``min_count`` times. With ``n`` words in its language,
    ``a`` occurrences, and ``l`` and ``r`` of its two parts, it scores ``1000 a n / (l r)``, rounded
    down, at the cut where this is least (the first of equal ones). Phrases that occur only
    within one and the same longer phrase are left out in its favour. ``rank`` orders by
    score, then count, then text.

    A null language counts as ``und``; null and empty texts hold no words, repeated rows count
    each, and an empty table gives an empty result. Other columns are ignored, whatever their
    names. Tasks count ``chunk_bytes`` of text at a time.
    """
    rows = docs.select(F.coalesce(docs[lang_column], F.lit("und")).alias("lang"),
                       F.coalesce(docs[text_column], F.lit("")).cast("binary").alias("text"))
    words = materialize(_phrase_counts(rows, 1, None, chunk_bytes), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    found = [words.where(F.col("f") >= min_count)]
    for length in range(2, longest + 1):
        counted = _phrase_counts(rows, length, _filter_of(found[-1], length - 1), chunk_bytes)
        found.append(materialize(counted.where(F.col("f") >= min_count), "phrases"))
    counts = found[0]
    for longer in found[1:]:
        counts = counts.unionByName(longer)
    cuts = materialize(_divide(counts.withColumn("phrase", F.col("phrase").cast("string"))), "cuts")

    # A phrase as frequent as one that is a word longer occurs only within that one.
    begins = F.when((F.col("k") == F.col("length") - 1) & (F.col("l") == F.col("a")), F.col("head"))
    ends = F.when((F.col("k") == 1) & (F.col("r") == F.col("a")), F.col("tail"))
    inner = cuts.select("lang", F.explode(F.array(begins, ends)).alias("phrase")).where("phrase is not null").distinct()
    best = (cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct(score().alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = best.join(inner, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
