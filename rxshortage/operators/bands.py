"""Counting rows into fixed, named bands that are all reported, empty or not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def band_frame(spark: SparkSession, labels: Sequence[str]) -> DataFrame:
    """(position, band) for a fixed list of labels, position 1-based."""
    return spark.createDataFrame([(i + 1, b) for i, b in enumerate(labels)],
                                 "position int, band string")


def count_band(value: Column, edges: Sequence[tuple[str, float | None]],
               unknown: str | None = None) -> Column:
    """Label of the band ``value`` falls in.

    ``edges`` are (label, lower bound) pairs in ascending order; a value belongs to
    the last band whose lower bound it reaches. Null goes to ``unknown``.
    """
    expr = None
    for label, low in reversed(edges):
        cond = value >= F.lit(low) if low is not None else F.lit(True)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(None).cast("string"))
    if unknown is not None:
        return F.when(value.isNull(), F.lit(unknown)).otherwise(expr)
    return expr
