"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshortage.session import run_folder


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``.

    Python workers started later also look for this library where the driver found it.
    """
    home = str(Path(__file__).resolve().parents[2])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if home not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [home, known]))
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` in parts of even size, for costly work on each row.

    A task reads at least one row group of a file, and a row group may hold a million
    documents; without this, a table of few row groups keeps only as many cores busy.
    """
    return df.hint("rebalance", F.col(key))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the shared checkpoint folder and reads it back.

    Later passes start from the stored rows, so a lost executor never forces the work
    before them to run again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
