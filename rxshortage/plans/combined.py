"""The enriched report table: current reports, parsed cells and catalogue attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshortage.functions import literal_field, normalize_din, parse_instant
from rxshortage.operators.latest import first_non_null
from rxshortage.plans.catalogue import drug_dimension, null_din_product
from rxshortage.plans import sql_common as _sql
from rxshortage.plans.reports import current_reports

COMBINED_COLUMNS = [
    "id", "din", "en_drug_brand_name", "company_name", "atc_number", "atc_description",
    "report_type", "status", "shortage_reason_label", "anticipated_start_date",
    "actual_start_date", "actual_end_date", "resolved", "avoided", "tier_3",
    "primary_ingredient", "manufacturer_count", "drug_class",
]


def enrich_reports(labelled: DataFrame, products: DataFrame, ingredients: DataFrame,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds catalogue class, primary ingredient and manufacturer count to reports.

    ``labelled`` holds one row per report with ``report_type`` and
    ``shortage_reason_label`` already extracted and the raw DIN text. The join is a
    left join on the normalised DIN against a table holding one row per DIN, so it
    never adds or drops a report; a null DIN matches nothing. AQE broadcasts the
    dimension when its runtime size allows and otherwise splits partitions of very
    frequent DINs. Columns named in ``keep`` are carried along.
    """
    keyed = labelled.withColumn("din", normalize_din("din"))
    dim = drug_dimension(products, ingredients).withColumnRenamed("class_name", "drug_class")
    out = keyed.join(dim.drop("drug_code"), "din", "left")
    return out.select(*[c for c in COMBINED_COLUMNS if c in out.columns], *keep)


def combined_dataset(reports: DataFrame, products: DataFrame, ingredients: DataFrame,
                     columns: list[str] | None = None) -> DataFrame:
    """Each current report with parsed cells and its catalogue class and ingredient.

    ``columns`` names the report columns a job needs (``type`` and
    ``shortage_reason`` stand for their parsed labels); by default all of them.
    """
    current = current_reports(reports, None if columns is None else ["din", *columns])
    labelled = current
    if "type" in current.columns:
        labelled = labelled.withColumn("report_type", literal_field("type", "label"))
    if "shortage_reason" in current.columns:
        labelled = labelled.withColumn("shortage_reason_label",
                                       literal_field("shortage_reason", "en_reason"))
    return enrich_reports(labelled, products, ingredients)


def combined_null_key_parity(reports: DataFrame, products: DataFrame,
                             ingredients: DataFrame) -> DataFrame:
    """The enriched table under the legacy rule that missing DINs match each other.

    Reports whose DIN does not normalise take the attributes of the first product
    (by file order) whose DIN does not normalise either. That product is a single
    row, so it is broadcast.
    """
    base = combined_dataset(reports, products, ingredients)
    blank = null_din_product(products, ingredients).select(
        F.col("class_name").alias("_class"), F.col("primary_ingredient").alias("_ingredient"),
        F.col("manufacturer_count").alias("_count"))
    out = base.join(F.broadcast(blank), F.col("din").isNull(), "left")
    null_din = F.col("din").isNull()
    return out.select(*[
        F.when(null_din, F.col("_ingredient")).otherwise(F.col(c)).alias(c) if c == "primary_ingredient"
        else F.when(null_din, F.col("_count")).otherwise(F.col(c)).alias(c) if c == "manufacturer_count"
        else F.when(null_din, F.col("_class")).otherwise(F.col(c)).alias(c) if c == "drug_class"
        else F.col(c) for c in COMBINED_COLUMNS])


def with_start_date(combined: DataFrame) -> DataFrame:
    """Adds ``start_date``: the actual start instant, else the anticipated one."""
    return combined.withColumn("start_date", F.coalesce(parse_instant("actual_start_date"),
                                                        parse_instant("anticipated_start_date")))


def unmatched_report_dins(combined: DataFrame, dimension: DataFrame) -> DataFrame:
    """Report DINs absent from the catalogue, with report and shortage counts."""
    keyed = combined.where(F.col("din").isNotNull())
    missing = keyed.join(dimension.select("din"), "din", "left_anti")
    return missing.groupBy("din").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("report_type") == "shortage").alias("shortages"),
        F.min("id").alias("first_id"),
        first_non_null("en_drug_brand_name", "id").alias("brand"))


# Reference SQL (DuckDB) of the jobs above, used by the tests.
COMBINED_DATASET_SQL = f"WITH {_sql.COMBINED_CTE} SELECT * EXCLUDE (start_date) FROM combined"

COMBINED_NULL_KEY_PARITY_SQL = f"""WITH {_sql.COMBINED_CTE},
blank AS (
  SELECT b.k.class_name AS class_name, pi.primary_ingredient, mk.manufacturer_count FROM (
    SELECT arg_min({{'drug_code': drug_code, 'class_name': class_name}}, src_seq) AS k
    FROM drug_products WHERE {_sql.din_key('drug_identification_number')} IS NULL) b
  LEFT JOIN primary_ing pi ON pi.drug_code = b.k.drug_code
  LEFT JOIN makers mk ON mk.ingredient_name = pi.primary_ingredient
  WHERE b.k IS NOT NULL)
SELECT c.id, c.din, c.en_drug_brand_name, c.company_name, c.atc_number, c.atc_description, c.report_type,
       c.status, c.shortage_reason_label, c.anticipated_start_date, c.actual_start_date, c.actual_end_date,
       c.resolved, c.avoided, c.tier_3,
       CASE WHEN c.din IS NULL THEN b.primary_ingredient ELSE c.primary_ingredient END,
       CASE WHEN c.din IS NULL THEN b.manufacturer_count ELSE c.manufacturer_count END,
       CASE WHEN c.din IS NULL THEN b.class_name ELSE c.drug_class END
FROM combined c LEFT JOIN blank b ON TRUE"""

UNMATCHED_REPORT_DINS_SQL = f"""WITH {_sql.COMBINED_CTE}
SELECT din, count(*) AS reports, count(*) FILTER (WHERE report_type = 'shortage') AS shortages,
       min(id) AS first_id, arg_min(en_drug_brand_name, id) FILTER (WHERE en_drug_brand_name IS NOT NULL) AS brand
FROM combined WHERE din IS NOT NULL AND din NOT IN (SELECT din FROM dimension) GROUP BY din"""
