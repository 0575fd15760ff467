"""Landed JSON downloads read with declared schemas.

* Page files: one JSON object per file with the server's counters and a ``data``
  array of report records (nested ``type`` and ``shortage_reason``).
* Record files: one top-level JSON array of records per file (catalogue products
  or active ingredients). File order is kept as ``src_seq`` so that "first in the
  file" stays well defined after the rows are shuffled.

A multi-line JSON file is read by one task, so these readers scale with the number
of files; large downloads should land as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rxshortage import schemas
from rxshortage.operators.ranking import global_rank

PAGE_ENVELOPE = StructType([f for f in schemas.REPORT_PAGES.fields
                            if f.name not in ("page_file", "fetched_at", "request_offset")])


def _contents(spark: SparkSession, folder: str, schema: StructType | ArrayType) -> DataFrame:
    """Every file with its ``path``, ``modified`` time and parsed ``content``, null if it is broken."""
    broken = "_unread_text"
    wanted = StructType([*schema.fields, StructField(broken, StringType())]) if isinstance(schema, StructType) else schema
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"),
        F.from_json("value", wanted, {"columnNameOfCorruptRecord": broken}).alias("content"))
    if isinstance(schema, StructType):
        files = files.withColumn("content", F.when(F.col(f"content.{broken}").isNull(), F.col("content")))
    return files


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed page files as page rows: file path, modification time and envelope.

    Files that cannot be read as a whole add no row; ``unreadable_files`` lists them.
    """
    pages = _contents(spark, folder, PAGE_ENVELOPE).where(F.col("content").isNotNull())
    return pages.select(F.col("path").alias("page_file"), F.col("modified").alias("fetched_at"),
                        F.lit(None).cast("bigint").alias("request_offset"),
                        *[F.col(f"content.{f.name}").alias(f.name) for f in PAGE_ENVELOPE.fields])


def unreadable_files(spark: SparkSession, folder: str, record: StructType | None = None) -> DataFrame:
    """Path and modification time of broken page files, or of broken files of ``record`` arrays.

    Spark passes over files without a single byte, so these are not listed.
    """
    schema = ArrayType(record) if record else PAGE_ENVELOPE
    return _contents(spark, folder, schema).where(F.col("content").isNull()).select("path", "modified")


def read_record_files(spark: SparkSession, folder: str, record: StructType, materialize=None,
                      numbered: bool = False, skip_unreadable: bool = False) -> DataFrame:
    """Top-level JSON arrays of records as rows, numbered in file order as ``src_seq``.

    Files are ordered by path, records by their place in the array; with ``numbered``, the
    records bring their own ``src_seq``. The job fails and names the file if one cannot be
    read as a whole, so no record is lost unnoticed; with ``skip_unreadable``, such files add
    no rows and ``unreadable_files`` lists them. ``materialize`` stores the sorted rows, so that
    numbering reads every file once.
    """
    fields = record if numbered else StructType([f for f in record.fields if f.name != "src_seq"])
    files, records = _contents(spark, folder, ArrayType(fields)), F.col("content")
    if not skip_unreadable:
        records = F.when(records.isNull(), F.raise_error(F.concat(F.lit("unreadable file of records: "), "path"))).otherwise(records)
    parsed = files.select("path", F.posexplode(records).alias("_place", "_r"))
    if not numbered:
        parsed = global_rank(parsed, [F.asc("path"), F.asc("_place")], "src_seq", materialize)
    columns = [F.col(f"_r.{f.name}").alias(f.name) for f in fields.fields]
    return parsed.select(*columns) if numbered else parsed.select(*columns, "src_seq")
