"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints that
differ in at most ``d`` bits agree on at least three of ``d + 3`` blocks, so joining on
every choice of three blocks finds all of them; the distance is then checked bit by bit.
Buckets of many fingerprints are cut into cells that meet pairwise in different tasks,
and a cell returns only the links that keep its groups together.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshortage.llm.components import connected_components
from rxshortage.llm.tables import materialize

_SEED = 42
_SHARED_BLOCKS = 3
# Fingerprints of one bucket compared in one task at a time.
_CELL = 1024


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half of the shingle hashes set it.

    Letters A-Z are lower-cased, words are runs of characters other than ASCII white
    space, and every shingle counts as often as it occurs. A text with fewer words than a
    shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total, counts = 0, np.zeros(64, dtype=np.int64)
    while len(part := np.fromiter((xxhash.xxh64_intdigest(g, _SEED) for _, g in zip(range(65_536), grams)),
                                  dtype="<u8")):
        total += len(part)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``id_column`` and ``fingerprint`` (64 bits as a long) of every row."""
    rows = docs.select(docs[id_column], docs[text_column])

    def compute(batches):
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))],
                                             names=[id_column, "fingerprint"])
    return rows.mapInArrow(compute, f"`{id_column}` {dict(rows.dtypes)[id_column]}, fingerprint bigint")


def _block_masks(distance: int) -> list[int]:
    """Masks of every choice of blocks that close fingerprints may share, as signed longs."""
    count = distance + _SHARED_BLOCKS
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = np.array([sum(c) for c in combinations(blocks, _SHARED_BLOCKS)], dtype=np.uint64)
    return masks.view(np.int64).tolist()


def spanning_links(marks: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints linked within ``distance``, one per row at most."""
    links, rest, queue = [], np.arange(len(marks)), []
    while len(rest):
        if queue:
            at = queue.pop()
        else:
            at, rest = rest[0], rest[1:]
        near = np.bitwise_count(marks[rest] ^ marks[at]) <= distance
        if near.any():
            found = rest[near].tolist()
            links += [(int(at), i) for i in found]
            queue += found
            rest = rest[~near]
    return links


def close_pairs(marks: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints within ``distance`` bits.

    ``marks`` has ``fingerprint`` (each once) and ``id``. The links join whatever is
    reachable; not every pair of a large group is listed.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("blocks"))
                      for i, m in enumerate(_block_masks(distance))])
    keyed = marks.select("fingerprint", "id", F.inline(masks))
    cells = materialize(
        keyed.groupBy("choice", "blocks").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
            "choice", "blocks", F.ceil(F.col("n") / _CELL).cast("int").alias("cells")), "buckets")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cells")).cast("int")
    met = keyed.join(cells, ["choice", "blocks"]).select(
        "choice", "blocks", "fingerprint", "id", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other"))
    grouped = met.groupBy("choice", "blocks", F.least("own", "other").alias("x"),
                          F.greatest("own", "other").alias("y")).agg(
        F.collect_list(F.struct("fingerprint", "id")).alias("members"))

    def compare(batches):
        for batch in batches:
            column = batch.column(0)
            ends, inner = column.offsets.to_numpy(), column.values
            prints = inner.field(0).to_numpy(zero_copy_only=False).view(np.uint64)
            ids = inner.field(1).to_numpy(zero_copy_only=False)
            found = []
            for start, end in zip(ends, ends[1:]):
                if end - start == 2:
                    if int(prints[start] ^ prints[start + 1]).bit_count() <= distance:
                        found.append((start, start + 1))
                else:
                    found += [(start + i, start + j) for i, j in spanning_links(prints[start:end], distance)]
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])],
                                             names=["a", "b"])
    return grouped.select("members").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """One row per document: id, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Null and blank texts have fingerprint 0 and are linked like any other. Ids are whole
    numbers; repeated rows stay and share their component. Other columns of ``docs`` are
    ignored, whatever their names; an empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(id_column).alias("id")), "fingerprints")
    groups = connected_components(close_pairs(distinct, distance))
    labels = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(labels, "fingerprint").select(id_column, "fingerprint", "component_id")
