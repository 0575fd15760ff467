"""Per-drug history features, the time split, top classes and training labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshortage.functions import elapsed_days
from rxshortage.operators.impute import fill_exact_median
from rxshortage.operators.latest import first_by, first_non_null

# The model's time split: history before 1 January 2024 UTC.
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Number of therapeutic classes kept as their own bucket.
DEFAULT_TOP_K = 10
OTHER_BUCKET = "OTHER"

FEATURE_COLUMNS = [
    "din", "prior_shortage_count", "prior_discontinuation_count", "prior_tier3_count",
    "manufacturer_count", "most_recent_date", "resolved_rate", "class_bucket",
    "brand_name", "atc_description", "days_since_last_shortage",
]


def cutoff_literal(cutoff: dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    micros = int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond
    return F.timestamp_micros(F.lit(micros))


def time_split(starts: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Labels each report history (before the cutoff), future (at or after) or undated."""
    c = cutoff_literal(cutoff)
    side = (F.when(F.col("start_date").isNull(), F.lit("undated"))
            .when(F.col("start_date") < c, F.lit("history")).otherwise(F.lit("future")))
    return starts.select("id", "start_date", side.alias("side"))


def top_classes(facts: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k classes with the most history reports, ties by class text ascending.

    Reports are counted, not drugs. Only k rows survive the ordered limit, so the
    closing rank window runs over k rows.
    """
    history = facts.where((F.col("start_date") < cutoff_literal(cutoff))
                          & F.col("atc_description").isNotNull())
    counts = history.groupBy("atc_description").agg(F.count(F.lit(1)).alias("reports"))
    top = counts.orderBy(F.desc("reports"), F.asc("atc_description")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("reports"), F.asc("atc_description")))
    return top.select(rank.cast("int").alias("rank"), "atc_description", "reports")


def latest_report_date(starts: DataFrame) -> DataFrame:
    """The greatest start date of any report: 'now' for scoring features."""
    return starts.agg(F.max("start_date").alias("reference_date"))


def with_class_bucket(grouped: DataFrame, top: DataFrame) -> DataFrame:
    """Turns ``_first_class`` into ``class_bucket``: a top class, else OTHER (null too).

    ``top`` holds at most k rows, so broadcasting it is bounded by construction.
    """
    names = top.select(F.col("atc_description").alias("_top"))
    out = grouped.join(F.broadcast(names), F.col("_first_class") == F.col("_top"), "left")
    bucket = F.when(F.col("_top").isNotNull(), F.col("_top")).otherwise(F.lit(OTHER_BUCKET))
    return out.withColumn("class_bucket", bucket).drop("_top", "_first_class")


def _feature_aggregates(keep: Column | None = None) -> list[Column]:
    """The per-drug aggregates, optionally over only the rows where ``keep`` holds."""
    def only(c: Column) -> Column:
        return c if keep is None else F.when(keep, c)

    order = only(F.col("id"))
    return [
        F.count_if(only(F.col("report_type") == "shortage")).alias("prior_shortage_count"),
        F.count_if(only(F.col("report_type") == "discontinuance")).alias("prior_discontinuation_count"),
        F.count_if(only(F.col("tier_3"))).alias("prior_tier3_count"),
        first_non_null(F.col("manufacturer_count"), order).cast("double").alias("manufacturer_count"),
        F.max(only(F.col("start_date"))).alias("most_recent_date"),
        F.coalesce(F.avg(only(F.col("resolved").cast("double"))), F.lit(0.0)).alias("resolved_rate"),
        first_by(F.col("atc_description"), order).alias("_first_class"),
        first_non_null(F.col("en_drug_brand_name"), order).alias("brand_name"),
        first_non_null(F.col("atc_description"), order).alias("atc_description"),
    ]


def _with_days(grouped: DataFrame, reference: Column) -> DataFrame:
    return grouped.withColumn(
        "days_since_last_shortage", elapsed_days(reference, F.col("most_recent_date")).cast("double"))


def raw_drug_features(facts: DataFrame, top: DataFrame, materialize=None) -> DataFrame:
    """Per-drug features as of the latest start date of ``facts``, before filling.

    One grouped pass over the reports: reports without a DIN form a group of their
    own so that the latest start date, which they count towards, comes from the
    same pass; that group is dropped afterwards. ``materialize`` (for example a
    checkpoint) pins the per-drug table so the scalars derived from it do not
    repeat the pass.
    """
    grouped = facts.groupBy("din").agg(*_feature_aggregates())
    if materialize is not None:
        grouped = materialize(grouped)
    latest = grouped.agg(F.max("most_recent_date").alias("_now")).withColumn("_one", F.lit(1))
    with_now = grouped.withColumn("_one", F.lit(1)).join(F.broadcast(latest), "_one")
    drugs = with_now.where(F.col("din").isNotNull())
    return with_class_bucket(_with_days(drugs, F.col("_now")), top).select(*FEATURE_COLUMNS)


def drug_features(facts: DataFrame, top: DataFrame, materialize=None) -> DataFrame:
    """Scoring features: every current report, dated or not, as of the latest start."""
    return fill_exact_median(raw_drug_features(facts, top, materialize),
                             ["manufacturer_count", "days_since_last_shortage"])


def training_set(facts: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                 top: DataFrame | None = None, materialize=None) -> DataFrame:
    """History features before the cutoff, labelled 1 when a later report exists.

    Features and the label come from one grouped pass over all reports: features
    aggregate only history rows, the label asks whether any row starts at or after
    the cutoff. Drugs without a history report are left out.
    """
    c = cutoff_literal(cutoff)
    top = top if top is not None else top_classes(facts, cutoff)
    history = F.col("start_date") < c
    grouped = facts.where(F.col("din").isNotNull()).groupBy("din").agg(
        *_feature_aggregates(history),
        F.count_if(history).alias("_history_reports"),
        F.max(F.col("start_date") >= c).alias("_future"))
    kept = with_class_bucket(_with_days(grouped.where(F.col("_history_reports") > 0), c), top)
    label = F.coalesce(F.col("_future"), F.lit(False)).cast("int").alias("label")
    rows = kept.select(*FEATURE_COLUMNS, label)
    if materialize is not None:
        rows = materialize(rows)
    return fill_exact_median(rows, ["manufacturer_count", "days_since_last_shortage"])


def drug_history_at_cutoff(facts: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Shortages and discontinuations before the cutoff, recency, and recurrence."""
    c = cutoff_literal(cutoff)
    history = F.col("start_date") < c
    grouped = facts.where(F.col("din").isNotNull()).groupBy("din").agg(
        F.count_if(history & (F.col("report_type") == "shortage")).alias("shortages_before"),
        F.count_if(history & (F.col("report_type") == "discontinuance")).alias("discontinuations_before"),
        F.max(F.when(history, F.col("start_date"))).alias("last_start"),
        F.count_if(history).alias("_history_reports"),
        F.max(F.col("start_date") >= c).alias("_future"))
    return grouped.where(F.col("_history_reports") > 0).select(
        "din", "shortages_before", "discontinuations_before", "last_start",
        elapsed_days(c, F.col("last_start")).alias("days_before_cutoff"),
        F.coalesce(F.col("_future"), F.lit(False)).alias("recurred"))


# Reference SQL (DuckDB) of the jobs above, used by the tests.
from rxshortage.plans import sql_common as _sql

TIME_SPLIT_SQL = f"""WITH {_sql.CURRENT_CTE}
SELECT id, s AS start_date, CASE WHEN s IS NULL THEN 'undated' WHEN s < {_sql.CUTOFF} THEN 'history'
                                  ELSE 'future' END AS side
FROM (SELECT id, coalesce({_sql.instant('actual_start_date')}, {_sql.instant('anticipated_start_date')}) AS s
      FROM current)"""

_TOP_CTE = f"""top AS (
  SELECT atc_description, count(*) AS reports FROM combined
  WHERE start_date < {_sql.CUTOFF} AND atc_description IS NOT NULL
  GROUP BY atc_description ORDER BY reports DESC, atc_description LIMIT 10)"""

TOP_CLASSES_SQL = f"""WITH {_sql.COMBINED_CTE}, {_TOP_CTE}
SELECT CAST(row_number() OVER (ORDER BY reports DESC, atc_description) AS INTEGER) AS rank,
       atc_description, reports FROM top"""

LATEST_REPORT_DATE_SQL = f"""WITH {_sql.CURRENT_CTE}
SELECT max(coalesce({_sql.instant('actual_start_date')}, {_sql.instant('anticipated_start_date')}))
       AS reference_date FROM current"""

_DAYS = "CAST(floor((epoch_us({ref}) - epoch_us({ts})) / 86400000000.0) AS BIGINT)"

DRUG_HISTORY_AT_CUTOFF_SQL = f"""WITH {_sql.COMBINED_CTE}
SELECT din, shortages_before, discontinuations_before, last_start,
       {_DAYS.format(ref=_sql.CUTOFF, ts='last_start')} AS days_before_cutoff, recurred
FROM (SELECT din,
        count(*) FILTER (WHERE start_date < {_sql.CUTOFF} AND report_type = 'shortage') AS shortages_before,
        count(*) FILTER (WHERE start_date < {_sql.CUTOFF} AND report_type = 'discontinuance')
          AS discontinuations_before,
        max(start_date) FILTER (WHERE start_date < {_sql.CUTOFF}) AS last_start,
        count(*) FILTER (WHERE start_date < {_sql.CUTOFF}) AS history,
        coalesce(bool_or(start_date >= {_sql.CUTOFF}), false) AS recurred
      FROM combined WHERE din IS NOT NULL GROUP BY din)
WHERE history > 0"""


def _features_sql(where: str, reference: str, extra: str = "") -> str:
    """Per-drug feature rows over ``combined`` rows matching ``where``, before filling."""
    def first(col: str) -> str:
        return f"arg_min({col}, id) FILTER (WHERE {where} AND {col} IS NOT NULL)"
    return f"""SELECT din,
        count(*) FILTER (WHERE {where} AND report_type = 'shortage') AS prior_shortage_count,
        count(*) FILTER (WHERE {where} AND report_type = 'discontinuance') AS prior_discontinuation_count,
        count(*) FILTER (WHERE {where} AND tier_3) AS prior_tier3_count,
        CAST({first('manufacturer_count')} AS DOUBLE) AS manufacturer_count,
        max(start_date) FILTER (WHERE {where}) AS most_recent_date,
        coalesce(avg(CAST(resolved AS DOUBLE)) FILTER (WHERE {where}), 0.0) AS resolved_rate,
        arg_min(CASE WHEN atc_description IN (SELECT atc_description FROM top) THEN atc_description
                     ELSE 'OTHER' END, id) FILTER (WHERE {where}) AS class_bucket,
        {first('en_drug_brand_name')} AS brand_name,
        {first('atc_description')} AS atc_description,
        CAST({_DAYS.format(ref=reference, ts=f'max(start_date) FILTER (WHERE {where})')} AS DOUBLE)
          AS days_since_last_shortage{extra}
      FROM combined WHERE din IS NOT NULL GROUP BY din"""


_FILLED = """SELECT din, prior_shortage_count, prior_discontinuation_count, prior_tier3_count,
       coalesce(manufacturer_count, (SELECT median(manufacturer_count) FROM raw)) AS manufacturer_count,
       most_recent_date, resolved_rate, class_bucket, brand_name, atc_description,
       coalesce(days_since_last_shortage, (SELECT median(days_since_last_shortage) FROM raw))
         AS days_since_last_shortage{label}
FROM raw"""

DRUG_FEATURES_SQL = f"""WITH {_sql.COMBINED_CTE}, {_TOP_CTE},
reference AS (SELECT max(start_date) AS t FROM combined),
raw AS ({_features_sql('TRUE', '(SELECT t FROM reference)')})
{_FILLED.format(label='')}"""

TRAINING_SET_SQL = f"""WITH {_sql.COMBINED_CTE}, {_TOP_CTE},
raw AS (SELECT * FROM ({_features_sql(f'start_date < {_sql.CUTOFF}', _sql.CUTOFF,
        f", count(*) FILTER (WHERE start_date < {_sql.CUTOFF}) AS history, "
        f"CAST(coalesce(bool_or(start_date >= {_sql.CUTOFF}), false) AS INTEGER) AS label")})
        WHERE history > 0)
{_FILLED.format(label=', label')}"""
