"""Removing passages that already stand in an earlier document.

A passage is repeated if a stretch of ``size`` bytes also starts in a document with a
smaller id. Equal stretches have the same anchor, the least hash among their short byte
groups, so texts are cut into fragments that share an anchor. Texts are dealt to parts by
their id. Each part first announces its anchors alone; then only fragments whose anchor
stands in several documents meet, in one of many buckets. There a suffix sort
(``suffix_sort``) brings equal stretches together and the smallest document id of each
class decides. All steps that need texts read one and the same shuffle of them.

A short line in very many documents, with other text around it each time, gives as many
different fragments with one anchor. Fragments of such a common anchor are taken apart:
their single stretches are dealt by a hash of their whole content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshortage.llm.suffix_sort import PrefixHashes, sort_groups

_LONGEST = 48  # stretches of one fragment
_CODEC = pa.Codec("zstd", compression_level=5)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _anchors(text: np.ndarray, size: int) -> np.ndarray:
    """The least hash of the byte groups inside each stretch of ``size`` bytes.

    Groups take two fifths of a stretch: long enough to be rare unless text is repeated.
    """
    gram = max(1, 2 * size // 5)
    hashes, width = _BYTES[text], 1
    whole, done = None, 0
    for bit in range(gram.bit_length()):
        if gram >> bit & 1:
            tail = hashes if whole is None else hashes[done:]
            whole = tail if whole is None else whole[:len(tail)] * _MIX + tail[:len(whole)]
            done += width
        hashes = hashes[:-width] * (_MIX + np.uint64(2 * width)) + hashes[width:]
        width *= 2
    whole = (whole ^ whole >> np.uint64(32)) * _MIX
    whole ^= whole >> np.uint64(29)
    reach, width = size - gram + 1, 1
    least = whole
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[:len(least) - (reach - width)], least[reach - width:])


def _fragments(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of stretches and anchor of each run of stretches with one anchor."""
    least = _anchors(text, size)
    new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    runs = np.diff(np.append(new, len(least)))
    parts = -(-runs // _LONGEST)
    starts = np.repeat(new, parts) + _LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return starts, np.diff(np.append(starts, len(least))), least[starts]


def _gather(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``text`` end to end, some at a time to keep the index arrays small."""
    parts = [text[:0]]
    for at in range(0, len(starts), 20_000):
        size = sizes[at:at + 20_000]
        ends = np.cumsum(size)
        parts.append(text[np.arange(ends[-1]) + np.repeat(starts[at:at + 20_000] - ends + size, size)])
    return np.concatenate(parts)


def _pack(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray, text: np.ndarray) -> tuple[bytes, int]:
    """Fragments as one compressed value, and its size before compression."""
    parts = [np.array([len(docs)], dtype=np.int64), docs.astype(np.int64), starts.astype(np.int64), anchors,
             counts.astype(np.uint8), text]
    data = b"".join(p.tobytes() for p in parts)
    return _CODEC.compress(data, asbytes=True), len(data)


def _unpack(packed: bytes, size: int) -> list[np.ndarray]:
    data = _CODEC.decompress(packed, size, asbytes=True)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    docs, starts = np.frombuffer(data, np.int64, 2 * n, 8).reshape(2, n)
    return [docs, starts, np.frombuffer(data, np.uint8, n, 8 + 20 * n).astype(np.int64),
            np.frombuffer(data, np.uint32, n, 8 + 16 * n), np.frombuffer(data, np.uint8, offset=8 + 21 * n)]


def _start_groups(hashes: PrefixHashes, rows: np.ndarray, at: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` sorted by anchor and first eight bytes, which equal stretches share, and these groups."""
    key = hashes.start_keys(at) * _MIX ^ anchors.astype(np.uint64) * _BYTES[0]
    order = np.argsort(key, kind="stable")
    return rows[order], key[order]


class _Meeting:
    """Fragments that share their anchor with one of another document, and their text."""

    def __init__(self, docs, starts, counts, anchors, text, size):
        order = np.argsort(anchors, kind="stable")
        edge = np.flatnonzero(np.diff(anchors[order].astype(np.int64), prepend=-1))
        ids = docs[order]
        spread = np.maximum.reduceat(ids, edge) > np.minimum.reduceat(ids, edge) if len(ids) else edge > 0
        self.rows = np.sort(order[np.repeat(spread, np.diff(np.append(edge, len(ids))))])
        lengths = counts + size - 1
        self.docs, self.starts, self.counts, self.anchors = (c[self.rows] for c in (docs, starts, counts, anchors))
        self.hashes = PrefixHashes(_gather(text, (np.cumsum(lengths) - lengths)[self.rows], lengths[self.rows]))
        self.at = np.cumsum(lengths[self.rows]) - lengths[self.rows]
        # Copies of a whole fragment with a smaller id: covered from end to end.
        self.copied = np.zeros(len(self.rows), dtype=bool)
        for count in np.unique(self.counts):
            own = np.flatnonzero(self.counts == count)
            own, groups = _start_groups(self.hashes, own, self.at[own], self.anchors[own])
            sorted_, classes = sort_groups(self.hashes, self.at[own], groups, int(count) + size - 1)
            self.copied[own[sorted_]] = _above_least(self.docs[own[sorted_]], classes)


def _above_least(docs: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a smaller document id is in the same class; classes are numbered in order."""
    return docs > np.minimum.reduceat(docs, np.flatnonzero(np.diff(classes, prepend=-1)))[classes] if len(docs) else docs > 0


def _runs(covered: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbours in ``covered`` (rising, not empty) with one owner."""
    new = np.concatenate([[True], (np.diff(covered) > 1) | (np.diff(owner[covered]) != 0)])
    return covered[new], covered[np.append(np.flatnonzero(new)[1:] - 1, len(covered) - 1)]


def split_fragments(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, text: np.ndarray,
                    size: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Fragments taken apart into single stretches, each of which stays with its smallest id.

    Returns document, start, content hash and place in ``text`` of those that stay, and
    document, start and number of stretches of every run that a smaller id covers.
    """
    owner = np.repeat(np.arange(len(docs)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = counts + size - 1
    at, place, hashes = (np.cumsum(lengths) - lengths)[owner] + inner, starts[owner] + inner, PrefixHashes(text)
    content = hashes.whole(at, size)
    content = (content ^ content >> np.uint64(32)) * _MIX
    content ^= content >> np.uint64(29)
    order = np.argsort(content, kind="stable")
    sorted_, classes = sort_groups(hashes, at[order], content[order], size)
    order = order[sorted_]
    later = np.zeros(len(at), dtype=bool)
    later[order] = _above_least(docs[owner[order]], classes)
    first, last = _runs(np.flatnonzero(later), owner) if later.any() else (order[:0], order[:0])
    return ((docs[owner[~later]], place[~later], content[~later], at[~later]),
            (docs[owner[first]], place[first], last - first + 1))


def find_repeats(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray, text: np.ndarray,
                 size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of every covered run of stretches among fragments of a bucket."""
    met = _Meeting(docs, starts, counts, anchors, text, size)
    copy, alive = np.flatnonzero(met.copied), np.flatnonzero(~met.copied)
    out = [(met.docs[copy], met.starts[copy], met.starts[copy] + met.counts[copy] + size - 1)]
    # The single stretches of the fragments that are left.
    total = met.counts[alive]
    owner = np.repeat(alive, total)
    inner = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
    at = met.at[owner] + inner
    order, groups = _start_groups(met.hashes, np.arange(len(at)), at, met.anchors[owner])
    sorted_, classes = sort_groups(met.hashes, at[order], groups, size)
    order = order[sorted_]
    covered = np.sort(order[_above_least(met.docs[owner[order]], classes)])
    if len(covered):
        first, last = _runs(covered, owner)
        place = met.starts[owner] + inner
        out.append((met.docs[owner[first]], place[first], place[last] + size))
    return tuple(np.concatenate(c) for c in zip(*out))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes from overlapping or touching ones."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:] - 1, len(reach) - 1)].tolist()))


def _in_several(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each value also stands beside another document id."""
    order = np.argsort(values, kind="stable")
    edge = np.flatnonzero(np.concatenate([[True], np.diff(values[order]) != 0]))
    ids, out = docs[order], np.empty(len(docs), dtype=bool)
    spread = np.maximum.reduceat(ids, edge) > np.minimum.reduceat(ids, edge)
    out[order] = np.repeat(spread, np.diff(np.append(edge, len(ids))))
    return out


def _totals(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of ``counts`` over all places of each value."""
    order = np.argsort(values, kind="stable")
    edge = np.flatnonzero(np.concatenate([[True], np.diff(values[order]) != 0]))
    out = np.empty(len(values), dtype=np.int64)
    out[order] = np.repeat(np.add.reduceat(counts[order].astype(np.int64), edge), np.diff(np.append(edge, len(values))))
    return out


def _cut_part(part: pa.Table, size: int) -> tuple[list[np.ndarray], list[tuple[np.ndarray, ...]]]:
    """Texts of a part that can hold a repeat, and document, starts, counts and anchors of each."""
    texts, found = [], []
    for i, text in zip(part["id"].to_pylist(), part["text"].to_pylist()):
        own = np.frombuffer(text.encode(), np.uint8)
        if i is not None and len(own) >= size:
            at, counts, anchors = _fragments(own, size)
            texts.append(own)
            found.append((np.full(len(at), i), at, counts, anchors))
    return texts, found


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)],
                                schema=schema)


_ANNOUNCED = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("anchors", pa.binary()), ("counts", pa.binary())])
_PACKED = pa.schema([("bucket", pa.int32()), ("packed", pa.binary()), ("size", pa.int64()), ("done", pa.bool_())])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 50,
                   part_bytes: int = 4_000_000, bucket_bytes: int = 3_000_000, anchor_bytes: int = 64_000_000,
                   common: int = 10_000) -> DataFrame:
    """One row per document: id, ``n_bytes``, removed ``spans`` (bytes) and ``kept`` bytes.

    Every byte covered by a stretch of ``size`` bytes that also starts in a document with
    a smaller id is removed; stretches are judged on the texts as given and never cross
    documents. Null texts count as empty; texts shorter than ``size`` are kept whole, and so
    are rows without an id, which take no part. Rows that repeat an id are judged together.
    Ids are whole numbers. Other columns of ``docs`` are ignored, whatever their names; an
    empty table gives an empty result. ``part_bytes``, ``bucket_bytes`` and ``anchor_bytes``
    say how much text stands behind one group of texts, fragments and announced anchors;
    fragments whose anchor has more than ``common`` of them are taken apart.
    """
    rows = docs.select(docs[id_column].cast("bigint").alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets, boards = (int(total // b) + 1 for b in (part_bytes, bucket_bytes, anchor_bytes))
    part_of = lambda *values: F.pmod(F.xxhash64(*values), F.lit(parts)).alias("part")
    # Rows without an id are dealt by their text.
    rows = rows.select(part_of("id", F.when(F.col("id").isNull(), F.col("text"))), "id", "text")

    def announce(part: pa.Table) -> pa.Table:
        _, found = _cut_part(part, size)
        if not found:
            return _table([], _ANNOUNCED)
        anchors = np.concatenate([f[3] for f in found])
        board, name, out = anchors % np.uint64(boards), part["part"][0].as_py(), []
        for b in np.unique(board).tolist():
            own, counts = np.unique((anchors[board == b] >> np.uint64(32)).astype(np.uint32), return_counts=True)
            out.append((b, name, own.tobytes(), np.minimum(counts, 65_535).astype(np.uint16).tobytes()))
        return _table(out, _ANNOUNCED)

    def meet(board: pa.Table) -> pa.Table:
        lists = [np.frombuffer(a, np.uint32) for a in board["anchors"].to_pylist()]
        anchors, ends = np.concatenate(lists), np.cumsum(list(map(len, lists)))[:-1]
        several = _in_several(anchors, np.repeat(np.arange(len(lists)), list(map(len, lists))))
        many = several & (_totals(anchors, np.concatenate([np.frombuffer(c, np.uint16) for c in board["counts"].to_pylist()])) > common)
        pick = lambda chosen: pa.array([a[s].tobytes() for a, s in zip(lists, np.split(chosen, ends))], pa.binary())
        return pa.table({"bucket": board["bucket"], "part": board["part"], "anchors": pick(several), "common": pick(many)})
    kind = "bucket int, part bigint, anchors binary, "
    shared = rows.groupBy("part").applyInArrow(announce, kind + "counts binary").groupBy("bucket").applyInArrow(
        meet, kind + "common binary")

    def cut(part: pa.Table, shared: pa.Table) -> pa.Table:
        texts, found = _cut_part(part, size)
        if not found:
            return _table([], _PACKED)
        docs_, at, counts, anchors = map(np.concatenate, zip(*found))
        low = (anchors >> np.uint64(32)).astype(np.uint32)  # equal anchors stay equal; the sort tells others apart
        names = low * np.uint64(boards) + anchors % np.uint64(boards)
        listed = lambda column: np.isin(names, np.concatenate([np.zeros(0, np.uint64), *(
            np.frombuffer(a, np.uint32).astype(np.uint64) * np.uint64(boards) + np.uint64(b)
            for b, a in zip(shared["bucket"].to_pylist(), shared[column].to_pylist()))]))
        met, many = _in_several(anchors, docs_) | listed("anchors"), listed("common")
        if not met.any():
            return _table([], _PACKED)
        ends = np.cumsum([len(f[0]) for f in found])
        text = np.concatenate([_gather(t, f[1][m], f[2][m] + size - 1) for t, f, m in zip(texts, found, np.split(met, ends[:-1]))
                               if m.any()])
        docs_, at, counts, anchors, low, many = (c[met] for c in (docs_, at, counts, anchors, low, many))
        # Copies of whole fragments within these texts are settled here, and so are those of
        # single stretches under a common anchor: a bucket gets them once from each part.
        own = _Meeting(docs_, at, counts, low, text, size)
        done = own.rows[own.copied]
        lengths = counts + size - 1
        offsets = np.cumsum(lengths) - lengths
        bucket = (anchors % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        many[done] = False
        order = order[~np.isin(order, done) & ~many[order]]
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        out = [(int(bucket[own[0]]), *_pack(docs_[own], at[own], counts[own], low[own],
                                            _gather(text, offsets[own], lengths[own])), False)
               for own in np.split(order, edges[1:])]
        if many.any():
            parts_of = _gather(text, offsets[many], lengths[many])
            (ids, places, content, spots), (later, begin, runs) = split_fragments(docs_[many], at[many], counts[many], parts_of, size)
            bucket = (content % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                out.append((int(bucket[own[0]]), *_pack(
                    ids[own], places[own], np.ones(len(own)), (content[own] >> np.uint64(32)).astype(np.uint32),
                    _gather(parts_of, spots[own], np.full(len(own), size))), False))
            if len(later):
                out.append((int(later[0]) % buckets, *_pack(later, begin, runs, np.zeros(len(later), np.uint32), text[:0]), True))
        if len(done):
            out.append((int(docs_[0]) % buckets, *_pack(docs_[done], at[done], counts[done], low[done], text[:0]), True))
        return _table(out, _PACKED)
    fragments = rows.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        cut, "bucket int, packed binary, size bigint, done boolean")

    def compare(group: pa.Table) -> pa.Table:
        open_, settled = [], []
        for row in zip(*(group[c].to_pylist() for c in ("packed", "size", "done"))):
            (settled if row[2] else open_).append(_unpack(*row[:2]))
        found = [find_repeats(*map(np.concatenate, zip(*open_)), size)] if open_ else []
        found += [(docs_, at, at + counts + size - 1) for docs_, at, counts, *_ in settled]
        found = [np.concatenate(c) for c in zip(*found)]
        order = np.argsort(found[0], kind="stable")
        own, at, to = (c[order] for c in found)
        edges = np.flatnonzero(np.diff(own, prepend=-1 if not len(own) else own[0] - 1))
        ends = pa.array(np.append(edges, len(own)).astype(np.int32))
        return pa.table({"id": own[edges], "starts": pa.ListArray.from_arrays(ends, pa.array(at)),
                         "ends": pa.ListArray.from_arrays(ends, pa.array(to))})
    spans = fragments.groupBy("bucket").applyInArrow(compare, "id bigint, starts array<bigint>, ends array<bigint>")
    spans = spans.select(part_of("id"), "id", "starts", "ends")

    def remove(part: pa.Table, spans: pa.Table) -> pa.Table:
        known: dict[int, list] = {}
        for i, starts, ends in zip(spans["id"].to_pylist(), spans["starts"], spans["ends"]):
            known.setdefault(i, []).append((starts.values.to_numpy(), ends.values.to_numpy()))
        spans_, kept, lengths = [], [], []
        for i, text in zip(part["id"].to_pylist(), part["text"]):
            data, own = text.as_py().encode(), []
            if i in known:
                own = merge_spans(*map(np.concatenate, zip(*known[i])))
            edges = [0, *(e for span in own for e in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans_.append([{"start": a, "end": b} for a, b in own])
            lengths.append(len(data))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({id_column: part["id"], "n_bytes": pa.array(lengths, pa.int64()), "spans": pa.array(spans_, kind),
                         "kept": pa.array(kept, pa.binary())})
    return rows.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(
        remove, f"`{id_column}` bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
