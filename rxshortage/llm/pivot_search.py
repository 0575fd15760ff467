"""Exact top-k search by inner product, with a table of distances to pivots.

Distances from every vector to a set of pivots are computed once. For a query ``q`` and a
candidate ``c`` the largest difference of their distances to a pivot is a lower bound of
their own distance, hence ``(|q|^2 + |c|^2 - bound^2) / 2`` an upper bound of their inner
product. Candidates are evaluated in the order of that bound until it cannot reach the
k-th best score any more, which leaves the exact result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshortage.llm.tables import materialize


def scaled(vector: Column, scale: float) -> Column:
    """Whole-number components ``floor(scale * x)``; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(vector.isNotNull() & usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def search_block(queries: np.ndarray, query_ids: np.ndarray, query_table: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, table: np.ndarray, k: int, step: int = 1024) -> tuple:
    """Best ``k`` of one block of candidates for each query: rows, candidate rows and scores.

    ``query_table`` and ``table`` hold the distances to the pivots, one column each.
    """
    norms = (vectors.astype(float) ** 2).sum(axis=1)
    table = np.ascontiguousarray(table.T)  # one row per pivot
    found_q, found_c, found_s = [], [], []
    gap, apart = np.empty(len(ids)), np.empty(len(ids))
    for i, q in enumerate(queries):
        gap[:] = 0
        for distances, own in zip(table, query_table[i]):
            np.abs(np.subtract(distances, own, out=apart), out=apart)
            np.maximum(gap, apart, out=gap)
        # Whole-number products: half a unit covers the rounding of the bound.
        bound = ((q.astype(float) ** 2).sum() + norms - gap ** 2) / 2 + 0.5
        bound[ids == query_ids[i]] = -np.inf
        best = np.zeros(0, dtype=np.int64)
        scores = np.zeros(0, dtype=np.int64)
        order = np.argsort(-bound)
        for at in range(0, len(order), step):
            if len(best) == k and bound[order[at]] < scores[-1]:
                break
            part = order[at:at + step]
            part = part[ids[part] != query_ids[i]]
            rows = np.concatenate([best, part])
            scores = np.concatenate([scores, np.rint(vectors[part] @ q).astype(np.int64)])
            top = np.lexsort((ids[rows], -scores))[:k]
            best, scores = rows[top], scores[top]
        found_q.append(np.full(len(best), i))
        found_c.append(best)
        found_s.append(scores)
    return np.concatenate(found_q), np.concatenate(found_c), np.concatenate(found_s)


def top_k(vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id",
          vector_column: str = "embedding", scale: float = 64.0, pivots: int = 16, block: int = 8192,
          query_block: int = 8192) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of every query's ``k`` best other rows.

    Vectors are scaled to whole numbers first; the score is their inner product, ties go
    to the smaller id. Rows that meet the condition ``queries`` are the queries, all rows
    are candidates. Vectors that are null or hold a null or non-finite component take no
    part; neither do null ids. A query is compared with the vectors of its own length. Of
    rows that repeat an id the largest vector counts. Queries meet candidates in blocks, so
    memory is bounded by the block sizes; an empty table gives an empty result.
    """
    rows = vectors.select(vectors[id_column].cast("bigint").alias("id"), queries.alias("asks"),
                          scaled(vectors[vector_column], scale).alias("v")).where("id is not null and v is not null")
    rows = materialize(rows.groupBy("id").agg(F.max("asks").alias("asks"), F.max("v").alias("v")), "vectors")
    count, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    # Pivots: a fixed number of rows, chosen by a hash of their id.
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    centres = [np.array(r["v"], dtype=float) for r in chosen]
    blocks, query_blocks = -(-max(1, count) // block), -(-max(1, asked) // query_block)
    spread = F.xxhash64(F.lit(1), "id")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("id", "v", F.lit(False).alias("asks"), F.pmod(spread, F.lit(blocks)).cast("int").alias("x"),
                             each(query_blocks).alias("y"))
    asking = rows.where("asks").select("id", "v", F.lit(True).alias("asks"), each(blocks).alias("x"),
                                       F.pmod(spread, F.lit(query_blocks)).cast("int").alias("y"))

    def compare(group: pa.Table) -> pa.Table:
        lists = group["v"].combine_chunks()
        lengths, every_id, every_asks = pc.list_value_length(lists).to_numpy(), group["id"].to_numpy(), group["asks"].to_numpy()
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        for length in np.unique(lengths):
            own = lengths == length
            ids, asks = every_id[own], every_asks[own]
            if asks.all() or not asks.any():
                continue
            flat = lists.filter(pa.array(own)).flatten().to_numpy().reshape(len(ids), length).astype(float)
            near = [c for c in centres if len(c) == length]
            near = np.array(near, dtype=float).reshape(len(near), length)
            table = np.sqrt(np.maximum(0, (flat ** 2).sum(axis=1)[:, None] + (near ** 2).sum(axis=1) - 2 * flat @ near.T))
            q, c, s = search_block(flat[asks], ids[asks], table[asks], flat[~asks], ids[~asks], table[~asks], k)
            found.append((ids[asks][q], ids[~asks][c], s))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    found = candidates.union(asking).groupBy("x", "y").applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
