"""Stream sources and restart-safe sinks.

* :func:`read_stream` reads a folder (or one file) of Parquet as a stream with a
  declared schema.
* :func:`start_upserts` runs an update-mode aggregation and writes each micro-batch's
  changed keys to ``<path>/batch_id=<n>``. A replayed batch overwrites its own
  folder, so a restart from the checkpoint never doubles a row; the current table
  is the row of the highest batch per key (:func:`read_upserts`).
* :func:`start_landing` appends rows to a Parquet file sink, whose commit log makes
  each row land exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rxshortage.operators.latest import latest_per_key


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder, or a single Parquet file, as a stream of rows."""
    source = path.rstrip("/")
    if not is_dir(spark, source):
        # A one-character class turns the file name into a glob that matches only it.
        head, name = source.rsplit("/", 1)
        source = f"{head}/[{name[0]}]{name[1:]}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_upserts(updates: DataFrame, path: str, checkpoint: str,
                  after_batch: Callable[[int], None] | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Starts an update-mode query whose changed rows land per batch under ``path``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if after_batch is not None:
            after_batch(batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_upserts(spark: SparkSession, path: str, key: str, schema: StructType) -> DataFrame:
    """The current table of an upsert sink: each key's row from its latest batch."""
    if not is_dir(spark, path):
        return spark.createDataFrame([], schema)
    landed = spark.read.parquet(path)
    columns = [f.name for f in schema.fields if f.name != key]
    latest = latest_per_key(landed, key, F.col("batch_id"), columns)
    return latest.select(*[f.name for f in schema.fields])


def start_landing(rows: DataFrame, path: str, checkpoint: str,
                  partition_by: Sequence[str] = (), available_now: bool = True) -> StreamingQuery:
    """Starts an append-mode query into a Parquet file sink at ``path``."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
