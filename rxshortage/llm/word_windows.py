"""Removing word sequences that already stand in an earlier document.

A window is a fixed number of neighbouring words. It belongs to its minimiser, the least of the
short word groups inside it, so equal windows belong together wherever they stand.
Neighbouring windows mostly share their minimiser; such a run travels as one packed text to
the minimiser's bucket, where sorting brings equal windows together, word by word.

Word groups that are common in the whole table rank last, so that a line in very many
documents does not gather all that surrounds it in one bucket. Windows wholly inside such a
line are alike everywhere, and of equal runs each task sends only that of the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GROUP = 3  # words of a group that can be a minimiser
_COMMON = 100_000  # most common groups that rank last
_LAST = np.uint64(1 << 63)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CODEC = pa.Codec("zstd", compression_level=3)
# A word that no UTF-8 text contains stands between two documents.
_END = b"\xff"


def _rolling(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words, from the hashes of words."""
    out = words[:max(0, len(words) - size + 1)]
    for at in range(1, size):
        out = out * _MIX + words[at:at + len(out)]
    return (out ^ out >> np.uint64(32)) * _MIX


class _Words:
    """The words of some texts in one row, with the hash of every word group."""

    def __init__(self, texts: list[bytes]):
        self.tokens = (b" " + _END + b" ").join(texts).split()
        coded = pa.array(self.tokens, pa.binary()).dictionary_encode()
        distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        self.ends = codes == (distinct.index(_END) if _END in distinct else -1)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
        self.groups = _rolling(hashes[codes], _GROUP) >> np.uint64(1)

    def whole(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each one on stand in one text."""
        seen = np.concatenate([[0], np.cumsum(self.ends)])
        return seen[size:] == seen[:-size] if len(self.ends) >= size else np.zeros(0, bool)

    def runs(self, size: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of windows and minimiser of every run of windows that share it."""
        whole = self.whole(size)
        if not whole.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        ranked = self.groups
        if len(common):
            at = np.minimum(np.searchsorted(common, ranked), len(common) - 1)
            ranked = np.where(common[at] == ranked, ranked | _LAST, ranked)
        least = ranked[:len(whole)]
        for at in range(1, size - _GROUP + 1):
            least = np.minimum(least, ranked[at:at + len(whole)])
        windows = np.flatnonzero(whole)
        new = np.concatenate([[True], (np.diff(windows) > 1) | (np.diff(least[windows]) != 0)])
        first = np.flatnonzero(new)
        return windows[first], np.diff(np.append(first, len(windows))), least[windows[first]]


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task, about ``size`` bytes of text at a time; ``text`` is the last column."""
    held, total = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            held.append(batch.slice(at, 64))
            total += pc.sum(pc.binary_length(held[-1].column(held[-1].num_columns - 1))).as_py() or 0
            if total > size:
                yield pa.Table.from_batches(held)
                held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _pack(rows: np.ndarray, texts: list[bytes]) -> tuple[int, int, bytes]:
    """Id, mark, place and number of windows of runs, and a text for each, as one compressed value.

    Runs stand in the order of their ids, so only the steps between these are kept.
    """
    data = np.diff(rows[0], prepend=0).tobytes() + rows[1:].astype(np.int32).tobytes() + b" ".join(texts)
    return rows.shape[1], len(data), _CODEC.compress(data, asbytes=True)


def _unpack(count: int, size: int, packed: bytes) -> tuple[np.ndarray, bytes]:
    data = _CODEC.decompress(packed, size, asbytes=True)
    rest = np.frombuffer(data, np.int32, 3 * count, 8 * count).reshape(3, count)
    return np.vstack([np.cumsum(np.frombuffer(data, np.int64, count)), rest]), data[20 * count:]


def _cut(chunk: pa.Table, size: int, buckets: int, common: np.ndarray) -> list[tuple[int, bool, int, int, bytes]]:
    """The runs of some documents, packed by bucket, and those that an earlier one of them covers."""
    chunk = chunk.sort_by("id")
    words = _Words(chunk["text"].to_pylist())
    starts, counts, least = words.runs(size, common)
    if not len(starts):
        return []
    ends = np.flatnonzero(words.ends)
    doc = np.searchsorted(ends, starts)
    ids, marks = chunk["id"].to_numpy()[doc], chunk["mark"].to_numpy()[doc]
    place = starts - np.concatenate([[0], ends + 1])[doc]
    text = b" ".join(words.tokens)
    edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words.tokens), np.int64, len(words.tokens)) + 1)])
    texts = [text[a:b] for a, b in zip(edges[starts].tolist(), (edges[starts + counts + size - 1] - 1).tolist())]
    first: dict[bytes, int] = {}
    covered = np.fromiter((first.setdefault(t, i) < i for t, i in zip(texts, ids.tolist())), bool, len(texts))
    rows = np.stack([ids, marks, place, counts])
    out = []
    if covered.any():
        out.append((int(ids[covered][0]) % buckets, True, *_pack(rows[:, covered], [])))
    bucket = (least % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    order = order[~covered[order]]
    for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(own):
            out.append((int(bucket[own[0]]), False, *_pack(rows[:, own], [texts[i] for i in own.tolist()])))
    return out


def find_repeats(rows: np.ndarray, text: bytes, size: int) -> np.ndarray:
    """The windows of a bucket's runs that also start in a document with a smaller id.

    ``rows`` has id, mark, place and number of windows of each run, ``text`` their words. The
    result has id, mark, place and number of windows of each covered stretch.
    """
    ids, _, place, counts = rows
    coded = pa.array(text.split(), pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy()
    lengths = counts + size - 1
    run = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(lengths) - lengths)[run] + inner
    # Windows whose hash stands alone have no equal; all others are sorted by their words.
    hashes = _rolling(np.random.default_rng(5).integers(1, 1 << 63, len(coded.dictionary), dtype=np.uint64)[codes], size)[at]
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    order = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    if not len(order):
        return rows[:, :0]
    columns = [codes[at[order] + k] for k in range(size)]
    by_words = np.lexsort(columns)
    order = order[by_words]
    new = np.concatenate([[True], np.any([np.diff(c[by_words]) != 0 for c in columns], axis=0)])
    least = np.minimum.reduceat(ids[run[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
    covered = np.sort(order[ids[run[order]] > least])
    if not len(covered):
        return rows[:, :0]
    new = np.concatenate([[True], (np.diff(covered) > 1) | (np.diff(run[covered]) != 0)])
    begin = np.flatnonzero(new)
    own = run[covered[begin]]
    return np.stack([ids[own], rows[1][own], place[own] + inner[covered[begin]], np.diff(np.append(begin, len(covered)))])


def _common_groups(rows: DataFrame, chunk_bytes: int) -> np.ndarray:
    """The word groups that occur most often, at most ``_COMMON`` of them, sorted.

    They only decide which bucket a window belongs to, never whether it is a repeat.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, chunk_bytes):
            groups, counts = np.unique(_Words(chunk["text"].to_pylist()).groups, return_counts=True)
            often = counts > max(8, counts.sum() // 20_000)
            yield pa.RecordBatch.from_arrays([pa.array(groups[often].astype(np.int64)), pa.array(counts[often])], ["word_group", "n"])
    counted = rows.select("text").mapInArrow(count, "word_group bigint, n bigint").groupBy("word_group").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word_group").limit(_COMMON)
    return np.sort(np.array([r["word_group"] for r in top.collect()], dtype=np.uint64))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 13,
                   chunk_bytes: int = 8_000_000, bucket_bytes: int = 3_000_000) -> DataFrame:
    """One row per document: id, ``n_words``, removed ``spans`` (words) and ``kept`` text.

    Words are separated by ASCII white space. A word goes if one of the windows of ``size``
    words around it also starts in a document with a smaller id; windows are judged on the
    texts as given and never cross documents. The words that stay are joined by one space.

    Null texts count as empty; texts shorter than ``size`` words are kept whole, and so are
    rows without an id, which take no part. Rows that repeat an id do not cover each other.
    Ids are whole numbers. Other columns of ``docs`` are ignored, whatever their names; an
    empty table gives an empty result. ``chunk_bytes`` and ``bucket_bytes`` say how much text
    stands behind the work that a task does at a time.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    # The mark tells texts apart that repeat an id.
    rows = docs.select(docs[id_column].cast("bigint").alias("id"), F.hash(text).cast("bigint").alias("mark"),
                       text.cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, parts = total // bucket_bytes + 1, total // chunk_bytes + 1
    known = rows.where(F.col("id").isNotNull())
    common = rows.sparkSession.sparkContext.broadcast(_common_groups(known, chunk_bytes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), ("done", pa.bool_()), ("n", pa.int64()), ("bytes", pa.int64()), ("packed", pa.binary())])
        for chunk in _chunks(batches, chunk_bytes):
            if packs := _cut(chunk, size, buckets, common.value):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*packs), schema)], schema=schema)
    runs = known.mapInArrow(cut, "bucket bigint, done boolean, n bigint, bytes bigint, packed binary")

    def compare(bucket: pa.Table) -> pa.Table:
        open_, texts, found = [], [], []
        for done, *pack in zip(*(bucket[c].to_pylist() for c in ("done", "n", "bytes", "packed"))):
            rows, text = _unpack(*pack)
            (found if done else open_).append(rows)
            texts.append(text)
        if open_:
            found.append(find_repeats(np.hstack(open_), b" ".join(texts), size))
        return pa.table(dict(zip(("id", "mark", "place", "windows"), np.hstack(found))))
    spans = runs.groupBy("bucket").applyInArrow(compare, "id bigint, mark bigint, place bigint, windows bigint")

    def remove(part: pa.Table, spans: pa.Table) -> pa.Table:
        covered: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for i, mark, place, windows in zip(*(spans[c].to_pylist() for c in ("id", "mark", "place", "windows"))):
            covered.setdefault((i, mark), []).append((place, place + windows + size - 1))
        totals, removed, kept = [], [], []
        for i, mark, text in zip(part["id"].to_pylist(), part["mark"].to_pylist(), part["text"]):
            words, own, at, stay = text.as_py().split(), [], 0, []
            for start, end in sorted(covered.get((i, mark), ())):
                if own and start <= own[-1]["end"]:
                    own[-1]["end"] = max(end, own[-1]["end"])
                else:
                    own.append({"start": start, "end": end})
            for span in own:
                stay += words[at:span["start"]]
                at = span["end"]
            totals.append(len(words))
            removed.append(own)
            kept.append(b" ".join(stay + words[at:]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({id_column: part["id"], "n_words": pa.array(totals, pa.int64()), "spans": pa.array(removed, kind),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})
    part = lambda *values: F.pmod(F.xxhash64(*values), F.lit(parts)).alias("part")
    # Rows without an id are dealt by their text.
    texts = rows.select(part("id", F.when(F.col("id").isNull(), F.col("mark"))), "*").groupBy("part")
    return texts.cogroup(spans.select(part("id"), "*").groupBy("part")).applyInArrow(
        remove, f"`{id_column}` bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, kept string")
