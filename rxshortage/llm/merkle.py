"""Merkle manifest of a dataset: one root digest, and a proof of membership for every row.

Rows are the leaves of one tree per group; the tops of these trees, in group order, are the
leaves of a last tree, the crown, whose top is the root. Every run of ``FAN`` neighbours
becomes the digest of its members until one node is left.

Proofs are made for many leaves at a time. A task holds a stretch of neighbouring leaves,
lists the fewest nodes that it cannot derive from them, gets those in one join, derives
all nodes that its leaves share and writes every single proof from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshortage.llm.tables import materialize
from rxshortage.operators.ranking import global_rank

FAN = 3
_CROWN = 0  # number of the last tree; those of the groups count from 1


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record, in hex: each value's UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


class _Level(NamedTuple):
    """The runs above some nodes of one level, sorted by tree and place."""

    tree: np.ndarray
    run: np.ndarray
    parent: np.ndarray  # for every node, which of these runs it belongs to
    slot: np.ndarray  # and where in the run it stands
    members: np.ndarray  # for every run, the places of its members
    missing: np.ndarray  # and which of them are not among the nodes
    joined: np.ndarray  # whether the run becomes a digest; the top of a finished tree stays as it is


def _climb(tree: np.ndarray, place: np.ndarray, size: np.ndarray) -> Iterator[_Level]:
    """Every level from nodes at ``place`` in trees of ``size`` such nodes up to the tops."""
    while size.max() > 1:
        run = place // FAN
        new = np.concatenate([[True], (np.diff(tree) != 0) | (np.diff(run) != 0)])
        parent, slot = np.cumsum(new) - 1, place % FAN
        tree, place, size = tree[new], run[new], size[new]
        members = FAN * place[:, None] + np.arange(FAN)
        missing = members < size[:, None]
        missing[parent, slot] = False
        yield _Level(tree, place, parent, slot, members, missing, size > 1)
        size = -(-size // FAN)


def missing_nodes(tree: np.ndarray, place: np.ndarray, size: np.ndarray) -> list[tuple[int, int, int]]:
    """Tree, level and place of the fewest nodes that, with those given, lead to all tops."""
    out = []
    for level, up in enumerate(_climb(tree, place, size)):
        runs, slots = np.nonzero(up.missing)
        out += zip(up.tree[runs].tolist(), [level] * len(runs), up.members[runs, slots].tolist())
    return out


def _join(grid: np.ndarray, up: _Level) -> np.ndarray:
    """The digest of every run of member digests."""
    whole = [hashlib.sha256(b"".join(row)).hexdigest().encode() if joined else row[0]
             for row, joined in zip(grid.tolist(), up.joined.tolist())]
    return np.array(whole, dtype="S64")


class _Proofs(NamedTuple):
    tops: np.ndarray  # digest of every tree's top
    owner: np.ndarray  # for every leaf, which top stands above it
    steps: np.ndarray  # for every leaf and level, its row in ``before`` and ``after``, or -1
    before: np.ndarray
    after: np.ndarray


def _prove(tree: np.ndarray, place: np.ndarray, size: np.ndarray, digests: np.ndarray, fetched: np.ndarray) -> _Proofs:
    """Proofs of leaves from themselves and the digests of their ``missing_nodes``."""
    owner, used, steps = np.arange(len(tree)), 0, []
    before, after = [np.zeros(0, "S128")], [np.zeros(0, "S128")]
    for up in _climb(tree, place, size):
        grid = np.zeros(up.members.shape, "S64")
        grid[up.parent, up.slot] = digests
        gaps = int(up.missing.sum())
        grid[up.missing], fetched = fetched[:gaps], fetched[gaps:]
        first, middle, last = grid.T
        none = np.zeros(len(grid), "S64")
        left = np.stack([none, first, np.char.add(first, middle)], 1)
        right = np.stack([np.char.add(middle, last), last, none], 1)
        before.append(left[up.parent, up.slot])
        after.append(right[up.parent, up.slot])
        steps.append(np.where(up.joined[up.parent[owner]], used + owner, -1))
        used += len(digests)
        owner, digests = up.parent[owner], _join(grid, up)
    steps = np.stack(steps, 1) if steps else np.zeros((len(tree), 0), np.int64)
    return _Proofs(digests, owner, steps, np.concatenate(before), np.concatenate(after))


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.cast(pa.binary()).to_pylist(), dtype="S64")


def _grow(nodes: pa.Table, levels: int) -> pa.Table:
    """All nodes that whole blocks of neighbours lead to within ``levels`` levels."""
    nodes = nodes.sort_by([("tree", "ascending"), ("place", "ascending")])
    tree, place, size = (_column(nodes, c) for c in ("tree", "place", "size"))
    digests, base, out = _digests(nodes["digest"]), nodes["level"][0].as_py(), []
    sizes = dict(zip(tree.tolist(), size.tolist()))
    for level, up in zip(range(1, levels + 1), _climb(tree, place, size)):
        grid = np.zeros(up.members.shape, "S64")
        grid[up.parent, up.slot] = digests
        digests = _join(grid, up)
        left = [-(-sizes[t] // FAN ** level) for t in up.tree[up.joined].tolist()]
        out.append(pa.table({
            "tree": up.tree[up.joined], "level": np.full(len(left), base + level, np.int32), "place": up.run[up.joined],
            "size": pa.array(left, pa.int64()), "digest": pa.array(digests[up.joined]).cast(pa.string())}))
    return pa.concat_tables(out)


_NODE = "tree bigint, level int, place bigint, size bigint, digest string"


def _all_nodes(leaves: DataFrame, total: int, largest: int, levels: int) -> list[DataFrame]:
    """All ``total`` leaves (level 0) and all nodes above them; ``size`` counts a tree's nodes of that level."""
    layers, block_size = [leaves], FAN ** levels
    while largest > 1:
        base = layers[-1].where((F.col("size") > 1) & (F.col("level") == levels * (len(layers) - 1)))
        block = F.struct("tree", F.floor(F.col("place") / block_size))
        # Blocks of small trees share a group, so that many small trees cost no more than a large one.
        bucket = F.pmod(F.xxhash64(block), F.lit(total // (2 * block_size) + 1))
        layers.append(materialize(base.groupBy(bucket).applyInArrow(lambda part: _grow(part, levels), _NODE), "nodes"))
        total, largest = (-(-n // block_size) for n in (total, largest))
    return layers


def prove_rows(leaves: DataFrame, group_column: str = "source", id_column: str = "doc_id",
               leaf_column: str = "leaf", levels: int = 8, stretch: int = 8_192) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to rows with a digest each.

    Groups follow each other by their text in UTF-8 order, null first; within a group, leaves
    follow each other by id (null first), those with equal ids by digest. ``proof`` lists,
    from the leaf to the root, the digests ``before`` and ``after`` the node in its run,
    each end to end; a row alone in its table has an empty one and is the root. Repeated
    rows are leaves of their own. Other columns of ``leaves`` are carried along and must not
    be named like those added. An empty table gives an empty result. One task adds up to
    ``levels`` levels to a tree at a time, and makes the proofs of ``stretch`` leaves.
    """
    given = leaves.columns
    own = {group_column: "_group", id_column: "_id", leaf_column: "_leaf"}
    rest = {c: f"_kept_{i}" for i, c in enumerate(given) if c not in own}
    rows = leaves.select(*[leaves[c].alias((own | rest)[c]) for c in given])
    save = lambda df: materialize(df, "leaves")
    # Other columns come last in the order: rows alike in the first three may differ there.
    ranked = materialize(global_rank(rows, [F.asc("_group"), F.asc("_id"), F.asc("_leaf")], "_at", save), "ranked")
    groups = ranked.groupBy("_group").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("size"))
    groups = materialize(global_rank(groups, [F.asc("_group")], "tree", save), "groups")
    trees, total, largest = (n or 0 for n in groups.agg(F.count(F.lit(1)), F.sum("size"), F.max("size")).first())
    named = groups.withColumnRenamed("_group", "_name")
    placed = ranked.join(named, F.col("_group").eqNullSafe(F.col("_name"))).withColumn("place", F.col("_at") - F.col("_first"))

    layers = _all_nodes(placed.select("tree", F.lit(0).alias("level"), "place", "size", F.col("_leaf").alias("digest")),
                        total, largest, levels)
    tops = [layer.where("size = 1") for layer in layers]
    crown = tops[0]
    for layer in tops[1:]:
        crown = crown.unionByName(layer)
    crown = materialize(crown.select(F.lit(_CROWN).cast("bigint").alias("tree"), F.lit(0).alias("level"),
                                     (F.col("tree") - 1).alias("place"), F.lit(trees).cast("bigint").alias("size"), "digest"),
                        "crown")
    nodes = layers[0]
    for layer in [*layers[1:], *_all_nodes(crown, trees, trees, levels)]:
        nodes = nodes.unionByName(layer)

    stretches = placed.select(F.floor((F.col("_at") - 1) / stretch).alias("stretch"), *placed.columns).groupBy("stretch")

    def shape(part: pa.Table) -> tuple[pa.Table, tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """The leaves in order, their places in their trees, and those of the trees in the crown."""
        part = part.sort_by("_at")
        tree = _column(part, "tree")
        above = np.unique(tree)
        return (part, (tree, _column(part, "place"), _column(part, "size")),
                (np.full(len(above), _CROWN), above - 1, np.full(len(above), trees)))

    def ask(part: pa.Table) -> pa.Table:
        _, low, high = shape(part)
        wanted = missing_nodes(*low) + missing_nodes(*high)
        columns = zip(*wanted) if wanted else [[], [], []]
        kinds = [("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64())]
        table = pa.table({name: pa.array(c, kind) for c, (name, kind) in zip(columns, kinds)})
        return table.append_column("stretch", pa.array([part["stretch"][0].as_py()] * len(wanted), pa.int64())).append_column(
            "turn", pa.array(range(len(wanted)), pa.int32()))
    wanted = stretches.applyInArrow(ask, "tree bigint, level int, place bigint, stretch bigint, turn int")
    fetched = wanted.join(nodes.drop("size"), ["tree", "level", "place"]).select("stretch", "turn", "digest")

    def answer(part: pa.Table, fetched: pa.Table) -> pa.Table:
        part, low, high = shape(part)
        known = _digests(fetched.sort_by("turn")["digest"])
        split = len(missing_nodes(*low))
        lower = _prove(*low, _digests(part["_leaf"]), known[:split])
        upper = _prove(*high, lower.tops, known[split:])
        crown_steps = upper.steps[lower.owner]
        steps = np.hstack([lower.steps, np.where(crown_steps < 0, -1, crown_steps + len(lower.before))])
        listed = steps >= 0
        take = pa.array(steps[listed])
        text = lambda a, b: pa.array(np.concatenate([a, b])).cast(pa.string()).take(take)
        pairs = pa.StructArray.from_arrays([text(lower.before, upper.before), text(lower.after, upper.after)], ["before", "after"])
        ends = np.concatenate([[0], np.cumsum(listed.sum(1))]).astype(np.int32)
        table = part.select([(own | rest)[c] for c in given]).rename_columns(given)
        for name, column in (("subroot", lower.tops[lower.owner]), ("root", upper.tops[upper.owner[lower.owner]])):
            table = table.append_column(name, pa.array(column).cast(pa.string()))
        return table.append_column("proof", pa.ListArray.from_arrays(pa.array(ends), pairs))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in leaves.dtypes)
    return stretches.cogroup(fetched.groupBy("stretch")).applyInArrow(
        answer, f"{kinds}, subroot string, root string, proof array<struct<before:string,after:string>>")
