"""From raw download files to the enriched report table, through the CSV exchange files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshortage import schemas
from rxshortage.plans.combined import enrich_reports
from rxshortage.plans.pages import delivered_records, latest_page_records
from rxshortage.sources.csv_files import MISSING_WORDS, read_csv, write_csv
from rxshortage.sources.landed_json import read_page_files, read_record_files, unreadable_files
from rxshortage.sources.writes import write_parquet

CATALOGUE = {"drug_products": schemas.DRUG_PRODUCTS, "active_ingredients": schemas.ACTIVE_INGREDIENTS}


def set_aside_unreadable(spark: SparkSession, landing: str, path: str) -> int:
    """Writes a table of all broken files below ``landing`` to ``path``; returns their number."""
    broken = unreadable_files(spark, f"{landing}/report_pages")
    for name, record in CATALOGUE.items():
        broken = broken.unionByName(unreadable_files(spark, f"{landing}/{name}", record))
    return write_parquet(broken, path, "unreadable files")


def files_to_csv(spark: SparkSession, landing: str, folder: str) -> None:
    """Turns the landed JSON files into one headed CSV table each for reports and catalogue.

    Reports are reduced to the latest version of each id. Their nested type and reason
    become JSON texts, each in a cell of its own.
    """
    reports = latest_page_records(delivered_records(read_page_files(spark, f"{landing}/report_pages")))
    nested = {c: F.to_json(c) for c in ("type", "shortage_reason")}
    write_csv(reports.withColumns(nested).select(*schemas.REPORT_COLUMNS), f"{folder}/shortage_reports")
    for name, record in CATALOGUE.items():
        rows = read_record_files(spark, f"{landing}/{name}", record, numbered=True, skip_unreadable=True)
        write_csv(rows, f"{folder}/{name}")


def combined_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched report table from the CSV files of ``files_to_csv``.

    Words for a missing value are null in every column of the files; texts inside the
    nested type and reason are left as they are.
    """
    reports = read_csv(spark, f"{folder}/shortage_reports", schemas.SHORTAGE_REPORTS, MISSING_WORDS)
    products, ingredients = (read_csv(spark, f"{folder}/{name}", schema, MISSING_WORDS) for name, schema in CATALOGUE.items())
    labelled = reports.withColumns({
        "report_type": F.from_json("type", schemas.REPORT_TYPE)["label"],
        "shortage_reason_label": F.from_json("shortage_reason", schemas.SHORTAGE_REASON)["en_reason"]})
    return enrich_reports(labelled, products, ingredients)
