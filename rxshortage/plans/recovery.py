"""Finding the catalogue drug behind reports that lack a readable DIN."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshortage.functions import normalize_din
from rxshortage.plans import sql_common as _sql


def comparable_name(text: str) -> Column:
    """A name in upper case with single blanks, or null if nothing is left of it."""
    name = F.trim(F.regexp_replace(F.upper(text), r"(?U)\s+", " "))
    return F.when(name != "", name)


def recover_missing_dins(current: DataFrame, products: DataFrame) -> DataFrame:
    """Reports without a DIN, and the one DIN that their company and brand point to.

    A product's brand may be followed by further words in the report ('Ratovex 20 mg');
    the longest brand that fits counts. Where several DINs fit, none is chosen. Every
    distinct pair of names is looked up once, by each of its beginnings, in a table with
    one row per company and brand, so frequent names cost no more than rare ones.
    """
    reports = current.where(normalize_din("din").isNull()).select(
        "id", "en_drug_brand_name", "company_name", comparable_name("company_name").alias("company"),
        comparable_name("en_drug_brand_name").alias("name"))
    brands = (products.select(comparable_name("company_name").alias("company"), comparable_name("brand_name").alias("brand"),
                              normalize_din("drug_identification_number").alias("din"))
              .dropna().groupBy("company", "brand").agg(F.count_distinct("din").alias("candidates"), F.min("din").alias("din")))
    words = F.split("name", " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    asked = reports.select("company", "name").dropna().distinct().withColumn("brand", F.explode(beginnings))
    found = asked.join(brands, ["company", "brand"]).groupBy("company", "name").agg(
        F.max_by(F.struct("candidates", "din"), F.length("brand")).alias("best"))
    return reports.join(found, ["company", "name"], "left").select(
        "id", "en_drug_brand_name", "company_name", F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.din")).alias("recovered_din"))


def _name_sql(column: str) -> str:
    return f"nullif(trim(regexp_replace(upper({column}), '[\\s\\x{{a0}}]+', ' ', 'g')), '')"


# Reference SQL (DuckDB) of the job above, used by the tests.
RECOVER_MISSING_DINS_SQL = f"""WITH {_sql.CURRENT_CTE},
reports AS (
  SELECT id, en_drug_brand_name, company_name, {_name_sql('company_name')} AS company, {_name_sql('en_drug_brand_name')} AS name
  FROM current WHERE {_sql.din_key('din')} IS NULL),
brands AS (
  SELECT {_name_sql('company_name')} AS company, {_name_sql('brand_name')} AS brand,
         {_sql.din_key('drug_identification_number')} AS din FROM drug_products),
fits AS (
  SELECT r.id, b.din FROM reports r JOIN brands b ON b.company = r.company AND starts_with(r.name || ' ', b.brand || ' ')
  WHERE b.din IS NOT NULL QUALIFY rank() OVER (PARTITION BY r.id ORDER BY length(b.brand) DESC) = 1)
SELECT r.id, any_value(r.en_drug_brand_name), any_value(r.company_name), count(DISTINCT f.din) AS candidates,
       CASE WHEN count(DISTINCT f.din) = 1 THEN min(f.din) END AS recovered_din
FROM reports r LEFT JOIN fits f USING (id) GROUP BY r.id"""
