"""Reports per start month and type, corrected as new versions of reports arrive.

State holds one short entry per report: the instant of its latest version, its month and its
type, kept by a grouped minimum inside Spark. Each batch lands the entries that it changed, and
the month table counts every report once, in the month and type of its latest entry. A version
that moves a report thereby takes it out of its old month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshortage.functions import parse_instant
from rxshortage.streaming.sinks import is_dir

_ENTRIES = "id long, latest struct<age: long, month: string, report_type: string>"


def latest_entries(pages: DataFrame) -> DataFrame:
    """A stream of landed pages as one entry per report; pages that come again change none.

    The smallest ``latest`` is the newest version; tied ones are ordered by month and type.
    """
    record = pages.select(F.explode("data").alias("r"))
    start = F.coalesce(parse_instant("r.actual_start_date"), parse_instant("r.anticipated_start_date"))
    never = F.lit(1 << 62)  # a report without a readable update is older than any other
    entry = F.struct(F.coalesce(-F.unix_micros(parse_instant("r.updated_date")), never).alias("age"),
                     F.date_format(F.trunc(F.to_date(start), "month"), "yyyy-MM-dd").alias("month"),
                     F.col("r.type.label").alias("report_type"))
    return record.select("r.id", entry.alias("latest")).groupBy("id").agg(F.min("latest").alias("latest"))


def month_table(spark: SparkSession, path: str) -> DataFrame:
    """The reports per month and type after the latest batch landed under ``path``."""
    landed = spark.read.schema(_ENTRIES).parquet(path) if is_dir(spark, path) else spark.createDataFrame([], _ENTRIES)
    current = landed.groupBy("id").agg(F.min("latest").alias("latest")).where(F.col("latest.month").isNotNull())
    return current.groupBy(F.to_date("latest.month").alias("month"), F.col("latest.report_type").alias("report_type")).agg(
        F.count(F.lit(1)).alias("reports"))
