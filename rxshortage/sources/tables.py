"""Parquet input tables under one base folder, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rxshortage import schemas
from rxshortage.session import configure


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    The schema is given, not inferred, so a missing column reads as null instead of
    shifting types, and Catalyst still prunes columns and pushes filters to the scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazily read input tables of one data folder."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        configure(self.spark)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def reports(self) -> DataFrame:
        return self._get("shortage_reports")

    @property
    def pages(self) -> DataFrame:
        return self._get("report_pages")

    @property
    def products(self) -> DataFrame:
        return self._get("drug_products")

    @property
    def ingredients(self) -> DataFrame:
        return self._get("active_ingredients")

    @property
    def requests(self) -> DataFrame:
        return self._get("explorer_requests")

    @property
    def history(self) -> DataFrame:
        return self._get("catalogue_history")

    @property
    def filings(self) -> DataFrame:
        return self._get("report_filings")
