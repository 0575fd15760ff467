"""Shortages as spans of time, and what could stand in for a drug that is short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshortage.functions import elapsed_days, literal_field, normalize_din, parse_instant
from rxshortage.operators.latest import first_non_null
from rxshortage.plans import sql_common as _sql
from rxshortage.plans.catalogue import kept_products


def shortage_spans(current: DataFrame) -> DataFrame:
    """``id``, ``din``, ``start`` and ``end`` (null while open) of every dated shortage report."""
    start = F.coalesce(parse_instant("actual_start_date"), parse_instant("anticipated_start_date"))
    spans = current.where(literal_field("type", "label") == "shortage").select(
        "id", normalize_din("din").alias("din"), start.alias("start"), parse_instant("actual_end_date").alias("end"))
    return spans.where(F.col("start").isNotNull())


def latest_update(current: DataFrame) -> DataFrame:
    """The latest readable ``updated_date`` of any report: how far the export reaches."""
    return current.agg(F.max(parse_instant("updated_date")).alias("reach"))


def _next_month(instant: str) -> Column:
    """The first start of a month at or after an instant."""
    month = F.date_trunc("month", instant)
    return F.to_date(F.when(F.col(instant) > month, month + F.expr("INTERVAL 1 MONTH")).otherwise(month))


def _running(changes: DataFrame, name: str) -> DataFrame:
    """Spans of months turned into how many are open at the start of each month that changes it."""
    events = changes.select(F.inline(F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("step")),
                                             F.struct(F.col("last").alias("month"), F.lit(-1).alias("step")))))
    steps = events.where(F.col("month").isNotNull()).groupBy("month").agg(F.sum("step").alias("step"))
    return steps.select("month", F.col("step").alias(name))


def open_shortages_by_month(current: DataFrame) -> DataFrame:
    """Reports open and drugs short at the start of every month that the export covers.

    A report adds one at the first month start it is open at and takes it away at the first
    it is not, so running sums over months give the counts and no report is copied to the
    months between. For drugs, spans are first merged per DIN. A DIN keeps one span per
    starting month, the longest, so even a very frequent one has only as many rows as there
    are months.
    """
    spans = shortage_spans(current)
    months = spans.select("din", _next_month("start").alias("first"), _next_month("end").alias("last"))
    months = months.where(F.col("last").isNull() | (F.col("last") > F.col("first")))
    never = F.lit("9999-12-01").cast("date")
    longest = months.where(F.col("din").isNotNull()).groupBy("din", "first").agg(
        F.max(F.coalesce("last", never)).alias("last"))
    in_order = Window.partitionBy("din").orderBy("first")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Only the part of a span that no earlier one covers is new.
    fresh = longest.withColumn("first", F.greatest("first", F.coalesce(reach, "first"))).where(F.col("last") > F.col("first"))
    drugs = fresh.withColumn("last", F.when(F.col("last") < never, F.col("last")))

    bounds = spans.agg(F.min(_next_month("start")).alias("lo")).crossJoin(latest_update(current))
    grid = bounds.where(F.col("lo") <= F.to_date("reach")).select(
        F.explode(F.sequence("lo", F.to_date("reach"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    steps = grid.join(_running(months, "open_reports"), "month", "left").join(_running(drugs, "drugs_short"), "month", "left")
    so_far = Window.orderBy("month")  # one row per month
    return steps.select("month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("open_reports", "drugs_short")])


def _merge_touching(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans of one key that overlap or touch as one, with their number of reports added up."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") > reach).cast("int"), F.lit(1))
    numbered = spans.withColumn("apart", apart).withColumn("period", F.sum("apart").over(in_order))
    return numbered.groupBy(*keys, "period").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("reports").alias("reports")).drop("period")


def shortage_periods(current: DataFrame) -> DataFrame:
    """The unbroken periods in which each drug was short.

    Reports that overlap or touch make one period; it has no end while one of them is open.
    Reports are merged within each starting month first and what is left per drug, so
    the many reports of a very frequent drug are spread over tasks.
    """
    never = F.to_timestamp(F.lit("9999-12-31 00:00:00"))
    spans = (shortage_spans(current).where(F.col("din").isNotNull())
             .join(latest_update(current), F.col("start") <= F.col("reach"))
             .where(F.col("end").isNull() | (F.col("end") > F.col("start")))
             .select("din", F.date_trunc("month", "start").alias("month"), "start", F.coalesce("end", never).alias("end"),
                     F.lit(1).alias("reports")))
    periods = _merge_touching(_merge_touching(spans, ["din", "month"]).drop("month"), ["din"])
    return periods.select("din", F.col("start").alias("period_start"),
                          F.when(F.col("end") < never, F.col("end")).alias("period_end"), "reports")


def shortage_duration_curve(current: DataFrame) -> DataFrame:
    """Per class, the estimated share of shortage periods that last longer than a number of days.

    This is the Kaplan-Meier estimate: a period still running counts among those at risk up
    to its present length. Periods are counted per class and length first, so the running
    sums of a class pass over its distinct lengths only. A drug has the first class text
    that any of its reports states.
    """
    classes = (current.select("id", normalize_din("din").alias("din"), "atc_description").where(F.col("din").isNotNull())
               .groupBy("din").agg(first_non_null("atc_description", "id").alias("atc_description")))
    periods = shortage_periods(current).join(latest_update(current)).join(classes, "din")
    over = F.coalesce(F.col("period_end") <= F.col("reach"), F.lit(False))
    days = elapsed_days(F.when(over, F.col("period_end")).otherwise(F.col("reach")), "period_start")
    lengths = periods.groupBy("atc_description", days.alias("days")).agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(over).alias("ended"))
    by_class = Window.partitionBy("atc_description")
    at_risk = lengths.withColumn("at_risk", F.sum("periods").over(by_class.orderBy(F.desc("days")))).where(F.col("ended") > 0)
    lasting = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_class.orderBy("days"))
    return at_risk.select("atc_description", "days", "at_risk", "ended", lasting.alias("still_short_share"))


def shortage_alternatives(combined: DataFrame, products: DataFrame, ingredients: DataFrame) -> DataFrame:
    """For every drug now short, the drugs with the same ingredients that are not.

    Drugs with the same set of ingredient codes and the same class have one key. The drugs
    still available are counted once per key, and each short drug reads the count of its own,
    so no pairs of drugs are formed.
    """
    short = combined.where((F.col("report_type") == "shortage") & (F.col("status") == "active_confirmed")
                           & F.col("din").isNotNull()).select("din").distinct().withColumn("short", F.lit(True))
    codes = ingredients.groupBy("drug_code").agg(
        F.array_sort(F.collect_set("active_ingredient_code")).alias("ingredient_codes")).where(F.size("ingredient_codes") > 0)
    companies = products.select("drug_code", "company_name")
    drugs = kept_products(products).join(codes, "drug_code").join(companies, "drug_code").join(short, "din", "left")
    available = drugs.where(F.col("short").isNull()).groupBy(F.struct("ingredient_codes", "class_name").alias("key")).agg(
        F.count(F.lit(1)).alias("alternatives"), F.count_distinct("company_name").alias("companies"))
    wanted = drugs.where("short").select("din", "ingredient_codes", F.struct("ingredient_codes", "class_name").alias("key"))
    found = wanted.join(available, "key", "left").select(
        "din", "ingredient_codes", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("alternatives", "companies")])
    return short.select("din").join(found, "din", "left")


def shortage_notice(current: DataFrame, filings: DataFrame) -> DataFrame:
    """Per start year, how far ahead of their start shortages are filed."""
    filed = filings.where(F.col("filed_at").isNotNull()).select(F.col("report_id").alias("id"), "filed_at")
    reports = shortage_spans(current).join(filed, "id")
    ahead = F.count_if(F.col("filed_at") < F.col("start"))
    return reports.groupBy(F.year("start").alias("year")).agg(
        F.count(F.lit(1)).alias("shortages"), ahead.alias("announced_ahead"), (ahead / F.count(F.lit(1))).alias("ahead_share"),
        F.median(elapsed_days("start", "filed_at")).alias("median_notice_days"))


# Reference SQL (DuckDB) of the jobs above, used by the tests.
SPANS_CTE = f"""{_sql.CURRENT_CTE},
spans AS (
  SELECT * FROM (
    SELECT id, {_sql.din_key('din')} AS din, {_sql.instant('actual_end_date')} AS ends,
           coalesce({_sql.instant('actual_start_date')}, {_sql.instant('anticipated_start_date')}) AS starts
    FROM current WHERE {_sql.literal_label('type', 'label')} = 'shortage') WHERE starts IS NOT NULL)"""

OPEN_SHORTAGES_BY_MONTH_SQL = f"""WITH {SPANS_CTE},
months AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(starts) FROM spans)),
                                (SELECT max({_sql.instant('updated_date')}) FROM current), INTERVAL 1 MONTH)) AS m)
SELECT CAST(m AS DATE) AS month, count(s.id) AS open_reports, count(DISTINCT s.din) AS drugs_short
FROM months LEFT JOIN spans s ON s.starts <= m AND (s.ends IS NULL OR s.ends > m)
WHERE m >= (SELECT min(starts) FROM spans) GROUP BY m"""

SHORTAGE_ALTERNATIVES_SQL = f"""WITH {_sql.COMBINED_CTE},
short AS (SELECT DISTINCT din FROM combined WHERE report_type = 'shortage' AND status = 'active_confirmed' AND din IS NOT NULL),
codes AS (
  SELECT drug_code, list_sort(list(DISTINCT active_ingredient_code)) AS codes FROM active_ingredients
  WHERE active_ingredient_code IS NOT NULL GROUP BY drug_code),
drugs AS (
  SELECT d.din, d.class_name, p.company_name, c.codes, d.din IN (SELECT din FROM short) AS is_short
  FROM dimension d JOIN drug_products p USING (drug_code) JOIN codes c USING (drug_code))
SELECT s.din, any_value(d.codes) AS ingredient_codes, CASE WHEN any_value(d.codes) IS NOT NULL THEN count(a.din) END AS alternatives,
       CASE WHEN any_value(d.codes) IS NOT NULL THEN count(DISTINCT a.company_name) END AS companies
FROM short s LEFT JOIN drugs d ON d.din = s.din
LEFT JOIN drugs a ON a.codes = d.codes AND a.class_name IS NOT DISTINCT FROM d.class_name AND NOT a.is_short
GROUP BY s.din"""

SHORTAGE_NOTICE_SQL = f"""WITH {SPANS_CTE}
SELECT CAST(year(starts) AS INTEGER) AS year, count(*) AS shortages, count(*) FILTER (WHERE filed < starts) AS announced_ahead,
       count(*) FILTER (WHERE filed < starts) / count(*) AS ahead_share,
       median(floor((epoch_us(starts) - epoch_us(filed)) / 86400000000.0)) AS median_notice_days
FROM (SELECT s.starts, timezone('UTC', f.filed_at) AS filed FROM spans s JOIN report_filings f ON f.report_id = s.id
      WHERE f.filed_at IS NOT NULL) GROUP BY 1"""

# A period starts with each report that no earlier one of its drug reaches.
SHORTAGE_PERIODS_SQL = f"""WITH {SPANS_CTE},
taken AS (
  SELECT din, starts, coalesce(ends, TIMESTAMP '9999-12-31') AS ends, id FROM spans
  WHERE din IS NOT NULL AND (ends IS NULL OR ends > starts)
    AND starts <= (SELECT max({_sql.instant('updated_date')}) FROM current)),
firsts AS (
  SELECT DISTINCT din, starts FROM taken t WHERE NOT EXISTS (
    SELECT 1 FROM taken e WHERE e.din = t.din AND e.starts < t.starts AND e.ends >= t.starts))
SELECT t.din, f.starts AS period_start, nullif(max(t.ends), TIMESTAMP '9999-12-31') AS period_end, count(*) AS reports
FROM taken t ASOF JOIN firsts f ON f.din = t.din AND f.starts <= t.starts GROUP BY t.din, f.starts"""

SHORTAGE_DURATION_CURVE_SQL = f"""WITH {_sql.CURRENT_CTE}, periods AS ({SHORTAGE_PERIODS_SQL}),
classes AS (
  SELECT {_sql.din_key('din')} AS din, arg_min(atc_description, id) FILTER (WHERE atc_description IS NOT NULL) AS class
  FROM current GROUP BY 1),
reach AS (SELECT max({_sql.instant('updated_date')}) AS e FROM current),
lengths AS (
  SELECT class, coalesce(period_end <= e, false) AS over,
         CAST(floor((epoch_us(least(period_end, e)) - epoch_us(period_start)) / 86400000000.0) AS BIGINT) AS days
  FROM periods JOIN classes USING (din), reach),
steps AS (
  SELECT class, days, count(*) FILTER (WHERE over) AS ended,
         (SELECT count(*) FROM lengths o WHERE o.class IS NOT DISTINCT FROM l.class AND o.days >= l.days) AS at_risk
  FROM lengths l GROUP BY class, days)
SELECT class, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY class ORDER BY days) AS still_short_share
FROM steps WHERE ended > 0"""
