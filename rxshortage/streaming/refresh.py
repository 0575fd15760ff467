"""Streaming versions of the refresh jobs.

Each job reads its input as a stream, keeps its state in Spark's state store under a
checkpoint folder and writes restart-safe outputs; started again with the same
folders it resumes where it stopped. ``max_files_per_trigger`` splits the input
into several micro-batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from rxshortage import schemas
from rxshortage.functions import literal_field, normalize_din, parse_instant
from rxshortage.plans import pages as page_plans
from rxshortage.plans import model as m
from rxshortage.plans.combined import enrich_reports, with_start_date
from rxshortage.operators.ranking import global_rank
from rxshortage.plans.features import drug_features
from rxshortage.plans.reports import TIE_ORDER
from rxshortage.streaming.month_counts import latest_entries, month_table
from rxshortage.streaming.sinks import is_dir, read_stream, read_upserts, start_landing, start_upserts

_BEST_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("b", StructType([
        StructField("_missing", BooleanType()),
        StructField("_newest", LongType()),
        StructField("r", schemas.PAGE_RECORD),
        StructField("fetched_at", TimestampType()),
        StructField("page_file", StringType())])),
])


def _distinct_records(pages_stream: DataFrame) -> DataFrame:
    """Records of pages not seen before (a page_file that arrives again is ignored)."""
    fresh = pages_stream.dropDuplicates(["page_file"])
    return fresh.select("page_file", "fetched_at", F.explode("data").alias("r"))


def _latest_updates(pages_stream: DataFrame) -> DataFrame:
    """Per record id, the best version so far (see ``pages.delivery_rank``)."""
    records = _distinct_records(pages_stream)
    return records.groupBy(F.col("r.id").alias("id")).agg(F.min(page_plans.delivery_rank()).alias("b"))


def landed_reports(spark: SparkSession, upserts: str) -> DataFrame:
    """The landed report table maintained by :func:`stream_report_pages`."""
    best = read_upserts(spark, upserts, "id", _BEST_SCHEMA)
    latest = page_plans.with_labels(page_plans.unpack_latest(best))
    return latest.select(*page_plans.LANDED_COLUMNS, "page_file", "fetched_at")


def stream_report_pages(spark: SparkSession, pages_path: str, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Upserts every landed page's records into the report table, one row per id."""
    stream = read_stream(spark, pages_path, schemas.REPORT_PAGES, max_files_per_trigger)
    query = start_upserts(_latest_updates(stream), f"{folder}/upserts", f"{folder}/checkpoint")
    query.awaitTermination()
    return landed_reports(spark, f"{folder}/upserts")


def _page_partials(pages: DataFrame) -> DataFrame:
    """Decomposable audit counters of a set of pages (sums, maxima, minima)."""
    size = F.coalesce(F.array_size("data"), F.lit(0))
    missing = (F.col("total").isNull() | F.col("limit").isNull()
               | F.col("total_pages").isNull() | F.col("remaining").isNull())
    return pages.agg(
        F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum(size), F.lit(0)).alias("records"),
        F.max("total").alias("total"), F.max("total_pages").alias("total_pages"),
        F.min("remaining").alias("remaining"), F.count_if(size == 0).alias("empty_pages"),
        F.count_if(missing).alias("pages_missing_counters"))


_AUDIT_PART = ("pages long, records long, total long, total_pages long, remaining long, empty_pages long, "
               "pages_missing_counters long, ids long")


def _audit_so_far(spark: SparkSession, parts: str) -> DataFrame:
    """The audit from the counters of all batches so far, a row or two for each."""
    partials = spark.read.schema(_AUDIT_PART).parquet(parts) if is_dir(spark, parts) else spark.createDataFrame([], _AUDIT_PART)
    one = partials.agg(
        F.coalesce(F.sum("ids"), F.lit(0)).cast("bigint").alias("ids"),
        F.sum("pages").alias("pages"), F.sum("records").alias("records"),
        F.coalesce(F.max("total"), F.lit(0)).alias("declared_total"),
        F.coalesce(F.max("total_pages"), F.lit(1)).alias("declared_pages"),
        F.coalesce(F.min("remaining"), F.lit(0)).alias("min_remaining"),
        F.sum("empty_pages").alias("empty_pages"), F.sum("pages_missing_counters").alias("missing"))
    ids = F.col("ids")
    return one.select(
        F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"), ids.alias("distinct_ids"),
        F.col("declared_total").cast("bigint"), F.col("declared_pages").cast("bigint"),
        F.col("min_remaining").cast("bigint"), (F.col("declared_total") - ids).cast("bigint").alias("shortfall"),
        F.coalesce(F.col("empty_pages"), F.lit(0)).cast("bigint").alias("empty_pages"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("pages_missing_counters"),
        (F.coalesce(F.col("records"), F.lit(0)) - ids).cast("bigint").alias("repeated_records"))


def stream_page_audit(spark: SparkSession, pages_path: str, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the download audit current while pages land, at the cost of each batch.

    Pages are de-duplicated by ``page_file`` in the state store. Each micro-batch
    adds one row of decomposable counters (written per batch id, so replays
    overwrite it); a second stream de-duplicates record ids and adds the number of new
    ones. After every batch the audit is added up from these few rows and written to
    ``<folder>/audit``.
    """
    def fresh_pages() -> DataFrame:
        stream = read_stream(spark, pages_path, schemas.REPORT_PAGES, max_files_per_trigger)
        return stream.dropDuplicates(["page_file"])

    parts = f"{folder}/parts"

    def write_counters(batch: DataFrame, batch_id: int) -> None:
        _page_partials(batch).write.mode("overwrite").parquet(f"{parts}/part=pages-{batch_id}")
        _audit_so_far(spark, parts).write.mode("overwrite").parquet(f"{folder}/audit")

    def write_new_ids(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.count("id").alias("ids")).write.mode("overwrite").parquet(f"{parts}/part=ids-{batch_id}")

    ids = fresh_pages().select(F.explode("data.id").alias("id")).dropDuplicates(["id"])
    for rows, write, name in ((ids, write_new_ids, "ids"), (fresh_pages(), write_counters, "pages")):
        (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint-{name}")
         .trigger(availableNow=True).start().awaitTermination())
    return _audit_so_far(spark, parts)


def stream_monthly_counts(spark: SparkSession, pages_path: str, folder: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Report counts per start month and type, corrected as revisions and late records land.

    The month table is current after every batch (``month_counts.month_table``), and a batch
    costs what its own records cost: see ``month_counts``.
    """
    stream = read_stream(spark, pages_path, schemas.REPORT_PAGES, max_files_per_trigger)
    start_upserts(latest_entries(stream), f"{folder}/entries", f"{folder}/checkpoint").awaitTermination()
    return month_table(spark, f"{folder}/entries")


def stream_first_report_alerts(spark: SparkSession, reports_path: str, folder: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per drug when its first report arrives, from the report export stream.

    Two restart-safe streams share the source: alerts (the first row of each new DIN,
    landed once), and per report id its current version with every DIN it was filed
    under. The final alert of a DIN names its smallest report id, with that report's
    current type and start date.
    """
    def source() -> DataFrame:
        return read_stream(spark, reports_path, schemas.SHORTAGE_REPORTS, max_files_per_trigger)

    alerts = (source().select(normalize_din("din").alias("din"), "id").where(F.col("din").isNotNull())
              .dropDuplicates(["din"]))
    vts = parse_instant("updated_date")
    # The same ordering as the batch job's latest version: newest instant, then values. State
    # holds only the leading values, up to the last one an alert needs.
    carried = TIE_ORDER[:TIE_ORDER.index("type") + 1]
    versions = source().select("id", normalize_din("din").alias("din_key"), F.struct(
        vts.isNotNull().alias("_has"), vts.alias("_ts"), *[F.col(c) for c in carried]).alias("b"))
    best = versions.groupBy("id").agg(F.max("b").alias("b"), F.collect_set("din_key").alias("dins"))
    queries = [
        start_landing(alerts, f"{folder}/alerts", f"{folder}/checkpoint-alerts"),
        start_upserts(best, f"{folder}/versions", f"{folder}/checkpoint-versions"),
    ]
    for q in queries:
        q.awaitTermination()
    current = spark.read.parquet(f"{folder}/versions").groupBy("id").agg(
        F.max_by(F.struct("b", "dins"), "batch_id").alias("v"))
    # Texts are parsed last, for the one report that each alert names.
    filed = current.select(F.explode("v.dins").alias("din"), F.struct(
        "id", "v.b.type", "v.b.actual_start_date", "v.b.anticipated_start_date").alias("report"))
    return filed.groupBy("din").agg(F.min("report").alias("first"), F.count(F.lit(1)).alias("reports")).select(
        "din", F.col("first.id").alias("first_id"), literal_field(F.col("first.type"), "label").alias("first_type"),
        F.coalesce(parse_instant("first.actual_start_date"),
                   parse_instant("first.anticipated_start_date")).alias("first_start"),
        F.col("reports").cast("bigint"))


def stream_rescore_drugs(spark: SparkSession, pages_path: str, reports: DataFrame,
                         products: DataFrame, ingredients: DataFrame, model_path: str,
                         folder: str, max_files_per_trigger: int | None = None,
                         rescore_every: int = 1) -> DataFrame:
    """Keeps every drug's score current as refresh pages land, with a saved model.

    After every ``rescore_every``-th micro-batch (and once all input is read) the
    landed refresh is merged into the export (later ``updated_date`` wins), features
    are rebuilt over the merged reports with the model's top classes, and the score
    table is rewritten. Features depend on medians and the latest date over all
    drugs, so a rescore covers every drug; ``rescore_every`` bounds how often that
    full pass runs. Nothing is refitted.
    """
    model = m.load_model(spark, model_path)
    top = m.top_classes_frame(spark, model)
    upserts = f"{folder}/upserts"

    def store(rows: DataFrame) -> DataFrame:
        path = f"{folder}/tables/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.parquet(path)
    export = store(page_plans.parsed_export(reports))  # parsed once, read by every rescore

    current = {"scored": False}

    def rescore(batch_id: int | None) -> None:
        if batch_id is not None and (batch_id + 1) % rescore_every:
            current["scored"] = False
            return
        merged = page_plans.merge_report_refresh(export, landed_reports(spark, upserts))
        facts = with_start_date(enrich_reports(merged.drop("updated_date", "source"),
                                               products, ingredients))
        scored = m.score_drugs(drug_features(facts, top, store), model)
        ranked = global_rank(scored.select("din", "risk_score"),
                             [F.desc("risk_score"), F.asc("din")], "rank", store)
        ranked.write.mode("overwrite").parquet(f"{folder}/scores")
        current["scored"] = True

    stream = read_stream(spark, pages_path, schemas.REPORT_PAGES, max_files_per_trigger)
    start_upserts(_latest_updates(stream), upserts, f"{folder}/checkpoint",
                  after_batch=rescore).awaitTermination()
    if not current["scored"]:
        rescore(None)
    return spark.read.parquet(f"{folder}/scores")


# Reference SQL (DuckDB) of the stream results once every input row has arrived.
def _monthly_counts_sql() -> str:
    from rxshortage.plans import pages as p
    from rxshortage.plans import sql_common as _sql
    landed = p._LANDED_CTE
    start = f"coalesce({_sql.instant('actual_start_date')}, {_sql.instant('anticipated_start_date')})"
    return f"""WITH {landed}
SELECT CAST(date_trunc('month', {start}) AS DATE) AS month, report_type, count(*) AS reports
FROM landed WHERE {start} IS NOT NULL GROUP BY 1, 2"""


def _first_alerts_sql() -> str:
    from rxshortage.plans import sql_common as _sql
    start = f"coalesce({_sql.instant('c.actual_start_date')}, {_sql.instant('c.anticipated_start_date')})"
    return f"""WITH {_sql.CURRENT_CTE},
pairs AS (SELECT DISTINCT {_sql.din_key('din')} AS din, id FROM shortage_reports),
per AS (SELECT din, min(id) AS first_id, count(*) AS reports FROM pairs WHERE din IS NOT NULL GROUP BY din)
SELECT per.din, per.first_id, {_sql.literal_label('c.type', 'label')} AS first_type, {start} AS first_start,
       per.reports
FROM per LEFT JOIN current c ON c.id = per.first_id"""


STREAM_MONTHLY_COUNTS_SQL = _monthly_counts_sql()
STREAM_FIRST_REPORT_ALERTS_SQL = _first_alerts_sql()
