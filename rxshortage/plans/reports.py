"""Report export cleaning: current versions, parsed cells, start dates, DIN keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshortage.functions import literal_field, normalize_din, parse_instant
from rxshortage.operators.latest import latest_per_key
from rxshortage.schemas import REPORT_COLUMNS


# Order in which versions with the same instant are compared: small, widely used columns
# first, the long reason text last. A job carries the shortest prefix holding the columns
# it needs, so it reads only those and still keeps the version a full read would keep.
TIE_ORDER = [
    "actual_start_date", "anticipated_start_date", "din", "type", "tier_3", "resolved",
    "atc_description", "en_drug_brand_name", "company_name", "atc_number", "status",
    "actual_end_date", "avoided", "updated_date", "shortage_reason",
]


def current_reports(reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per report id: the version with the latest ``updated_date``.

    Rows sharing an id are versions of one report (a page copied twice, or an older
    revision). The version is ``updated_date`` read as an instant; a null or
    unreadable date ranks lowest; versions with the same instant are ranked by their
    values in ``TIE_ORDER``. Every later report job reads this result. ``columns``
    names the report columns a job uses; only the prefix of ``TIE_ORDER`` that
    covers them is carried (and read), which never changes the version kept: the
    ranking is decided at the first differing column, and versions that agree on
    the whole prefix give the job the same values.
    """
    if columns is None:
        carried = TIE_ORDER
    else:
        carried = TIE_ORDER[:max(TIE_ORDER.index(c) for c in columns if c != "id") + 1]
    out = latest_per_key(reports, "id", parse_instant("updated_date"), carried)
    return out.select("id", *[c for c in REPORT_COLUMNS if c in carried])


def parse_report_literals(current: DataFrame) -> DataFrame:
    """Report type label and English shortage reason from the literal text cells."""
    return current.select(
        "id",
        literal_field("type", "label").alias("report_type"),
        literal_field("shortage_reason", "en_reason").alias("shortage_reason_label"))


def report_start_dates(current: DataFrame) -> DataFrame:
    """Actual and anticipated start instants, and the start date the jobs use."""
    actual = parse_instant("actual_start_date")
    anticipated = parse_instant("anticipated_start_date")
    return (current.select("id", actual.alias("actual_start"),
                           anticipated.alias("anticipated_start"))
            .withColumn("start_date", F.coalesce("actual_start", "anticipated_start"))
            .withColumn("start_source",
                        F.when(F.col("actual_start").isNotNull(), F.lit("actual"))
                        .when(F.col("anticipated_start").isNotNull(), F.lit("anticipated"))))


def normalize_dins(reports: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct raw DIN text of reports and catalogue with its join key.

    Counting happens per input before the union, so each side shuffles one row per
    distinct text and task rather than every row.
    """
    texts = (reports.select(F.col("din").alias("din_text"))
             .unionByName(products.select(F.col("drug_identification_number").alias("din_text")))
             .where(F.col("din_text").isNotNull()))
    counted = texts.groupBy("din_text").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("din_text", normalize_din("din_text").alias("din"), "occurrences")


def repeated_ids(reports: DataFrame) -> DataFrame:
    """The ids that more than one row has."""
    rows = reports.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    return rows.where(F.col("_rows") > 1).select("id")


def mark_repeated(reports: DataFrame, repeated: DataFrame) -> DataFrame:
    """``reports`` with ``_repeated``: whether the row's id is one of ``repeated``.

    Every task gets the set bits of the hashed repeated ids, at most 262,144 words. A row
    whose bit is unset cannot be repeated and stays where it is; only the others are
    joined by id.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 24))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    words = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    tested = reports.join(F.broadcast(words), word == F.col("_word"), "left").select(
        *reports.columns, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias("_maybe"))
    found = tested.where("_maybe").join(repeated.withColumn("_repeated", F.lit(True)), "id", "left")
    return tested.where(~F.col("_maybe")).select(*reports.columns, F.lit(False).alias("_repeated")).unionByName(
        found.select(*reports.columns, F.coalesce("_repeated", F.lit(False)).alias("_repeated")))


def _with_reasons(marked: DataFrame) -> DataFrame:
    """Adds ``reasons``: the codes of a row's problems, none for a clean row.

    Codes: 'no_din' (null DIN), 'din' (DIN that is not a whole number), 'no_type'
    (null type), 'type' (type without a label), 'date' (unreadable actual start),
    'undated' (no readable start at all), 'dup' (id on more than one row).
    """
    actual = parse_instant("actual_start_date")
    anticipated = parse_instant("anticipated_start_date")
    checks = [
        ("date", F.col("actual_start_date").isNotNull() & actual.isNull()),
        ("din", F.col("din").isNotNull() & normalize_din("din").isNull()),
        ("dup", F.col("_repeated")),
        ("no_din", F.col("din").isNull()),
        ("no_type", F.col("type").isNull()),
        ("type", F.col("type").isNotNull() & literal_field("type", "label").isNull()),
        ("undated", actual.isNull() & anticipated.isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]),
                       lambda x: x.isNotNull())
    return marked.withColumn("reasons", reasons)


def quarantine_bad_reports(reports: DataFrame, repeated: DataFrame) -> DataFrame:
    """Every export row with a problem the model cannot absorb, with reason codes."""
    narrow = reports.select("id", "din", "type", "actual_start_date", "anticipated_start_date")
    flagged = _with_reasons(mark_repeated(narrow, repeated)).drop("anticipated_start_date", "_repeated")
    return flagged.where(F.size("reasons") > 0)


def clean_reports(reports: DataFrame, repeated: DataFrame) -> DataFrame:
    """Export rows without any quarantine reason, for the clean side of the split."""
    return _with_reasons(mark_repeated(reports, repeated)).where(F.size("reasons") == 0).select(*reports.columns)


# Reference SQL (DuckDB) of the jobs above, used by the tests.
from rxshortage.plans import sql_common as _sql

CURRENT_REPORTS_SQL = f"WITH {_sql.CURRENT_CTE} SELECT * FROM current"

PARSE_REPORT_LITERALS_SQL = f"""WITH {_sql.CURRENT_CTE}
SELECT id, {_sql.literal_label('type', 'label')} AS report_type,
       {_sql.literal_label('shortage_reason', 'en_reason')} AS shortage_reason_label
FROM current"""

NORMALIZE_DINS_SQL = f"""SELECT din_text, {_sql.din_key('din_text')} AS din, count(*) AS occurrences
FROM (SELECT din AS din_text FROM shortage_reports
      UNION ALL SELECT drug_identification_number FROM drug_products)
WHERE din_text IS NOT NULL GROUP BY din_text"""

REPORT_START_DATES_SQL = f"""WITH {_sql.CURRENT_CTE}
SELECT id, a AS actual_start, b AS anticipated_start, coalesce(a, b) AS start_date,
       CASE WHEN a IS NOT NULL THEN 'actual' WHEN b IS NOT NULL THEN 'anticipated' END AS start_source
FROM (SELECT id, {_sql.instant('actual_start_date')} AS a, {_sql.instant('anticipated_start_date')} AS b
      FROM current)"""

QUARANTINE_BAD_REPORTS_SQL = f"""SELECT id, din, type, actual_start_date, reasons FROM (
  SELECT id, din, type, actual_start_date, list_filter([
    CASE WHEN actual_start_date IS NOT NULL AND {_sql.instant('actual_start_date')} IS NULL THEN 'date' END,
    CASE WHEN din IS NOT NULL AND {_sql.din_key('din')} IS NULL THEN 'din' END,
    CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'dup' END,
    CASE WHEN din IS NULL THEN 'no_din' END,
    CASE WHEN type IS NULL THEN 'no_type' END,
    CASE WHEN type IS NOT NULL AND {_sql.literal_label('type', 'label')} IS NULL THEN 'type' END,
    CASE WHEN {_sql.instant('actual_start_date')} IS NULL
          AND {_sql.instant('anticipated_start_date')} IS NULL THEN 'undated' END], lambda x: x IS NOT NULL) AS reasons
  FROM shortage_reports) WHERE len(reasons) > 0"""
