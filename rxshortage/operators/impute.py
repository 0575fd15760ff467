"""Filling missing values with exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_exact_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls of each column with the exact median of its non-null values.

    The median is the middle value, or the mean of the two middle values, as a
    double; a column without any value stays null. Spark's exact ``median`` keeps a
    count per distinct value, so for whole-number features (counts, days) its state
    is bounded by the number of distinct values, not rows. All medians come from one
    aggregate of ``df`` itself, a single row that is broadcast back; both sides
    share ``df``'s plan, so its shuffles run once.
    """
    medians = df.agg(*[F.median(F.col(c).cast("double")).alias(f"_median_{c}") for c in columns])
    joined = (df.withColumn("_one", F.lit(1))
              .join(F.broadcast(medians.withColumn("_one", F.lit(1))), "_one"))
    return joined.select(*[
        F.coalesce(F.col(c).cast("double"), F.col(f"_median_{c}")).alias(c) if c in columns else F.col(c)
        for c in df.columns])
