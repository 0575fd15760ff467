"""Exact 1-based ranks over a global sort order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                materialize=None) -> DataFrame:
    """Adds ``name``: the row's position in ``order`` (which must be a total order).

    The sort range-partitions the rows; inside each sorted partition
    ``monotonically_increasing_id`` numbers rows in order. Row counts per partition
    (one row per partition) give each partition's offset, which is broadcast back.
    ``materialize`` (for example ``DataFrame.checkpoint``) pins the sorted partitions
    so both uses see the same rows.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    if materialize is not None:
        tagged = materialize(tagged)
    tagged = (tagged.withColumn("_part", F.shiftrightunsigned("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    rank = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("bigint")
    return (ranked.withColumn(name, rank).drop("_mid", "_part", "_local", "_offset")
            .orderBy(name))


def previous_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                      carry: Sequence[str], materialize=None) -> DataFrame:
    """Adds ``previous_<c>`` for each ``carry`` column: the value on the row before,
    within the same ``group``, in ``order`` (which must be total within a group).

    A per-group window would put a very frequent group on one task. Instead rows are
    ranked over one global order (group, then order), which range partitioning
    splits evenly even inside a hot group, and each row is joined to the row whose
    rank is one lower: an equi-join on a unique key, free of skew.
    """
    ranked = global_rank(df, [F.asc(c) for c in [*group, *order]], "_pos", materialize)
    prev = ranked.select((F.col("_pos") + 1).alias("_pos"),
                         *[F.col(g).alias(f"_g_{g}") for g in group],
                         *[F.col(c).alias(f"previous_{c}") for c in carry])
    joined = ranked.join(prev, "_pos", "left")
    same = None
    for g in group:
        cond = F.col(g).eqNullSafe(F.col(f"_g_{g}"))
        same = cond if same is None else same & cond
    out = joined.select(*ranked.columns, *[
        F.when(same, F.col(f"previous_{c}")).alias(f"previous_{c}") for c in carry])
    return out.drop("_pos")
