"""Keeping one version per key, and per-group 'first' values in a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: Column,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    A null version ranks lowest. Rows tied on the version are ordered by their own
    values, so exact copies collapse and the choice among differing rows is still
    deterministic. This is one grouped ``max`` over a struct: Spark combines it on
    the map side, so a key repeated a billion times shuffles one row per task.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c != key]
    # The version is projected first, so it is computed once per row in generated code.
    versioned = df.select(key, version.alias("_v"), *cols)
    ranked = F.struct(F.col("_v").isNotNull().alias("_has"), F.col("_v"), *[F.col(c) for c in cols])
    best = versioned.groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in cols])


def first_non_null(value: Column | str, order: Column | str) -> Column:
    """Aggregate: ``value`` at the smallest ``order`` among rows where it is not null."""
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    return F.min_by(v, F.when(v.isNotNull(), o))


def first_by(value: Column | str, order: Column | str) -> Column:
    """Aggregate: ``value`` at the smallest ``order``, nulls included."""
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    return F.min_by(v, o)
