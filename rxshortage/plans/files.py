"""Row counts the project reports after every write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshortage.functions import normalize_din
from rxshortage.plans import sql_common as _sql
from rxshortage.plans.reports import current_reports


def table_row_counts(spark: SparkSession, t) -> DataFrame:
    """(table_name, row_count) for the five inputs and three derived tables.

    'page_records' counts delivered records, 'current_reports' distinct report ids
    and 'drug_scores' the distinct normalised DINs of current reports (the number of
    scored drugs). Each count is one aggregate over one scan.
    """
    def one(name: str, df: DataFrame, count) -> DataFrame:
        return df.agg(count.cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")

    rows = F.count(F.lit(1))
    parts = [
        one("shortage_reports", t.reports, rows),
        one("report_pages", t.pages, rows),
        one("drug_products", t.products, rows),
        one("active_ingredients", t.ingredients, rows),
        one("explorer_requests", t.requests, rows),
        one("page_records", t.pages, F.coalesce(F.sum(F.coalesce(F.array_size("data"), F.lit(0))), F.lit(0))),
        one("current_reports", t.reports, F.count_distinct("id")),
        one("drug_scores", current_reports(t.reports, ["din"]).select(normalize_din("din").alias("k")),
            F.count_distinct("k")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) of the job above, used by the tests.
TABLE_ROW_COUNTS_SQL = f"""WITH {_sql.CURRENT_CTE}
SELECT 'shortage_reports' AS table_name, count(*) AS row_count FROM shortage_reports
UNION ALL SELECT 'report_pages', count(*) FROM report_pages
UNION ALL SELECT 'drug_products', count(*) FROM drug_products
UNION ALL SELECT 'active_ingredients', count(*) FROM active_ingredients
UNION ALL SELECT 'explorer_requests', count(*) FROM explorer_requests
UNION ALL SELECT 'page_records', CAST(coalesce(sum(coalesce(len(data), 0)), 0) AS BIGINT) FROM report_pages
UNION ALL SELECT 'current_reports', count(DISTINCT id) FROM shortage_reports
UNION ALL SELECT 'drug_scores', count(DISTINCT {_sql.din_key('din')}) FROM current"""
