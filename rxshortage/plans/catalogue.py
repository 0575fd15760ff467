"""The drug product catalogue: ingredient counts, primary ingredients, DIN dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshortage.functions import normalize_din
from rxshortage.operators.latest import first_by, first_non_null
from rxshortage.plans import sql_common as _sql


def manufacturer_counts(ingredients: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct non-null companies over the products containing each ingredient name.

    Lines whose product is missing, or whose company is null, add no company, so a
    count can be 0. The distinct count is planned as a local de-duplication of
    (ingredient, company) pairs before the shuffle, so a very common ingredient
    costs one row per company, not one per product line.
    """
    lines = ingredients.where(F.col("ingredient_name").isNotNull()).select("drug_code", "ingredient_name")
    companies = products.select("drug_code", "company_name")
    joined = lines.join(companies, "drug_code", "left")
    return joined.groupBy("ingredient_name").agg(
        F.count_distinct("company_name").alias("manufacturer_count"))


def primary_ingredients(ingredients: DataFrame) -> DataFrame:
    """Each product code's first named ingredient line in landed file order."""
    return ingredients.groupBy("drug_code").agg(
        first_non_null("ingredient_name", "src_seq").alias("primary_ingredient"))


def products_with_din(products: DataFrame) -> DataFrame:
    """Products with their normalised DIN next to the raw text."""
    return products.withColumn("din", normalize_din("drug_identification_number"))


def kept_products(products: DataFrame) -> DataFrame:
    """One product per normalised DIN: the one with the smallest ``src_seq``, whole."""
    keyed = products_with_din(products).where(F.col("din").isNotNull())
    kept = keyed.groupBy("din").agg(first_by(F.struct("drug_code", "class_name"), "src_seq").alias("_p"))
    return kept.select("din", "_p.drug_code", "_p.class_name")


def drug_dimension(products: DataFrame, ingredients: DataFrame) -> DataFrame:
    """One catalogue row per DIN with class, primary ingredient and its manufacturer count.

    The product kept for a DIN depends only on file order, so products are reduced
    to one per DIN first and only those are enriched.
    """
    kept = kept_products(products)
    primary = primary_ingredients(ingredients)
    counts = manufacturer_counts(ingredients, products)
    out = (kept.join(primary, "drug_code", "left")
           .join(counts.withColumnRenamed("ingredient_name", "primary_ingredient"),
                 "primary_ingredient", "left"))
    return out.select("din", "drug_code", "class_name", "primary_ingredient",
                      F.col("manufacturer_count").cast("bigint"))


def null_din_product(products: DataFrame, ingredients: DataFrame) -> DataFrame:
    """The product the legacy join rule matches to reports without a DIN, enriched.

    Among products whose DIN does not normalise, the one with the smallest
    ``src_seq``; at most one row.
    """
    keyed = products_with_din(products).where(F.col("din").isNull())
    first = keyed.agg(first_by(F.struct("drug_code", "class_name"), "src_seq").alias("_p"))
    first = first.select("_p.drug_code", "_p.class_name").where(F.col("drug_code").isNotNull())
    primary = primary_ingredients(ingredients)
    counts = manufacturer_counts(ingredients, products)
    out = (first.join(primary, "drug_code", "left")
           .join(counts.withColumnRenamed("ingredient_name", "primary_ingredient"),
                 "primary_ingredient", "left"))
    return out.select("class_name", "primary_ingredient",
                      F.col("manufacturer_count").cast("bigint"))


def ingredient_line_stats(ingredients: DataFrame) -> DataFrame:
    """Per product code: ingredient lines (repeats counted) and distinct named ones."""
    return ingredients.groupBy("drug_code").agg(
        F.count(F.lit(1)).alias("ingredient_lines"),
        F.count_distinct("ingredient_name").alias("named_ingredients"))


def ingest_catalogue(products: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Catalogue products with normalised DIN and ingredient-line checks."""
    stats = ingredient_line_stats(ingredients)
    out = products_with_din(products).join(stats, "drug_code", "left")
    return out.select(
        "drug_code", "din", F.col("drug_identification_number").alias("din_text"),
        "brand_name", "company_name", "class_name", "src_seq",
        F.coalesce("ingredient_lines", F.lit(0)).cast("bigint").alias("ingredient_lines"),
        F.coalesce("named_ingredients", F.lit(0)).cast("bigint").alias("named_ingredients"))


def orphan_ingredients(ingredients: DataFrame, products: DataFrame) -> DataFrame:
    """Ingredient lines whose product code is missing from the catalogue."""
    return (ingredients.join(products.select("drug_code"), "drug_code", "left_anti")
            .select("src_seq", "drug_code", "active_ingredient_code", "ingredient_name",
                    "strength", "strength_unit"))


def duplicate_product_dins(products: DataFrame) -> DataFrame:
    """Products sharing a normalised DIN, and which one the drug dimension keeps."""
    keyed = products_with_din(products).where(F.col("din").isNotNull())
    groups = keyed.groupBy("din").agg(F.count(F.lit(1)).alias("group_size"),
                                      F.min("src_seq").alias("_first"))
    shared = groups.where(F.col("group_size") > 1)
    out = keyed.join(shared, "din")
    return out.select("din", "drug_code", "src_seq", "company_name", "class_name",
                      (F.col("src_seq") == F.col("_first")).alias("kept"), "group_size")


# Reference SQL (DuckDB) of the jobs above, used by the tests.
MANUFACTURER_COUNTS_SQL = f"WITH {_sql.MAKERS_CTE} SELECT ingredient_name, manufacturer_count FROM makers"

PRIMARY_INGREDIENTS_SQL = f"WITH {_sql.PRIMARY_CTE} SELECT drug_code, primary_ingredient FROM primary_ing"

DRUG_DIMENSION_SQL = f"WITH {_sql.DIMENSION_CTE} SELECT * FROM dimension"

INGEST_CATALOGUE_SQL = f"""SELECT p.drug_code, {_sql.din_key('p.drug_identification_number')} AS din,
       p.drug_identification_number AS din_text, p.brand_name, p.company_name, p.class_name, p.src_seq,
       coalesce(s.lines, 0) AS ingredient_lines, coalesce(s.named, 0) AS named_ingredients
FROM drug_products p LEFT JOIN (
  SELECT drug_code, count(*) AS lines, count(DISTINCT ingredient_name) AS named
  FROM active_ingredients GROUP BY drug_code) s USING (drug_code)"""

ORPHAN_INGREDIENTS_SQL = """SELECT src_seq, drug_code, active_ingredient_code, ingredient_name, strength,
       strength_unit
FROM active_ingredients WHERE drug_code NOT IN (SELECT drug_code FROM drug_products)"""

DUPLICATE_PRODUCT_DINS_SQL = f"""SELECT din, drug_code, src_seq, company_name, class_name,
       src_seq = min(src_seq) OVER (PARTITION BY din) AS kept, count(*) OVER (PARTITION BY din) AS group_size
FROM (SELECT *, {_sql.din_key('drug_identification_number')} AS din FROM drug_products)
WHERE din IS NOT NULL QUALIFY count(*) OVER (PARTITION BY din) > 1"""
