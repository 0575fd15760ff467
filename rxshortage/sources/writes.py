"""Writing tables with their row count reported, counted during the write itself."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("rxshortage")


def write_parquet(df: DataFrame, path: str, name: str) -> int:
    """Writes ``df`` as Parquet at ``path`` and returns (and logs) its row count.

    The count is an observed metric of the write, so it costs no second pass.
    """
    observation = Observation(name)
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(observation.get["rows"])
    log.info("wrote %d rows of %s to %s", rows, name, path)
    return rows
