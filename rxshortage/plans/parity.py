"""The score file under the legacy data-handling rules.

Where the risk jobs clean the data first, the legacy scoring read the export as
downloaded. This job keeps those rules so its output can be compared row for row
with score files produced that way:

* every export row counts, copies and older versions of a report included;
* empty cells and words such as 'N/A' and 'NaN' are missing values in every text column;
* drugs are grouped by the DIN text as exported, so '01012345' and '1012345.0'
  are separate drugs, and rows without a DIN are left out of the features;
* the catalogue join uses the whole-number DIN, and reports whose DIN is not a
  number take the attributes of the first catalogue product whose DIN is not one;
* start dates are read in the export's one full layout
  ('YYYY-MM-DDThh:mm:ss+hh:mm'); a date-only or other text counts as missing;
* the label asks whether the same DIN text has any report at or after the cutoff.

Scoring uses the training columns (unseen classes encode as zeros).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshortage.functions import literal_field
from rxshortage.plans import model as m
from rxshortage.plans.evaluation import fit_on
from rxshortage.plans.catalogue import null_din_product
from rxshortage.plans.combined import enrich_reports
from rxshortage.plans.features import DEFAULT_CUTOFF, drug_features, top_classes, training_set

# The export's own date-time layout, the only one the legacy date reading accepted.
_EXPORT_LAYOUT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


# Cell texts the legacy reader took as missing.
MISSING_WORDS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                 "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def missing_as_null(df: DataFrame) -> DataFrame:
    """``df`` with the words for a missing value turned into null in every text column."""
    return df.select(*[F.when(~F.col(c).isin(MISSING_WORDS), F.col(c)).alias(c) if t == "string" else F.col(c)
                       for c, t in df.dtypes])


def _export_instant(col: str) -> F.Column:
    return F.when(F.col(col).rlike(_EXPORT_LAYOUT), F.col(col).try_cast("timestamp"))


def parity_facts(reports: DataFrame, products: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Every export row, enriched under the legacy join rule, keyed by DIN text."""
    reports, products, ingredients = map(missing_as_null, (reports, products, ingredients))
    labelled = (reports
                .withColumn("report_type", literal_field("type", "label"))
                .withColumn("shortage_reason_label", literal_field("shortage_reason", "en_reason"))
                .withColumn("_din_text", F.col("din")))
    enriched = enrich_reports(labelled, products, ingredients, keep=("_din_text",))
    blank = null_din_product(products, ingredients).select(
        F.col("primary_ingredient").alias("_ingredient"), F.col("manufacturer_count").alias("_count"))
    joined = enriched.join(F.broadcast(blank), F.col("din").isNull(), "left")  # at most one row
    return joined.select(
        "id", F.col("_din_text").alias("din"), "en_drug_brand_name", "atc_description", "report_type",
        "tier_3", "resolved",
        F.when(F.col("din").isNull(), F.col("_count")).otherwise(F.col("manufacturer_count"))
        .alias("manufacturer_count"),
        F.coalesce(_export_instant("actual_start_date"), _export_instant("anticipated_start_date"))
        .alias("start_date"))


def reference_parity_scores(reports: DataFrame, products: DataFrame, ingredients: DataFrame,
                            cutoff: dt.datetime = DEFAULT_CUTOFF, materialize=None) -> DataFrame:
    """The score table as the legacy rules produce it, highest risk first."""
    facts = parity_facts(reports, products, ingredients)
    if materialize is not None:
        facts = materialize(facts)
    top = top_classes(facts, cutoff)
    training = training_set(facts, cutoff, top)
    model = fit_on(training, top, materialize)
    scored = m.score_drugs(drug_features(facts, top), model)
    return scored.select(*m.SCORE_COLUMNS).orderBy(F.desc("risk_score"), F.asc("din"))
