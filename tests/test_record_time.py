"""What was on record when, and shortages as spans, on made-up rows with worked-out results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from rxshortage import jobs, schemas
from rxshortage.plans import evaluation, reports, supply
from rxshortage.sources.tables import Tables

UTC = dt.timezone.utc
CUTOFF = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _states(spark, rows):
    """Catalogue states from (state id, product, recorded at, DIN, company, class, on market, ingredients)."""
    return spark.createDataFrame(rows, schemas.CATALOGUE_HISTORY)


def test_later_records_change_no_feature(spark, small_dir):
    """Filings, ratings, ends and catalogue states from the cutoff on leave all features alone."""
    t = Tables(spark, small_dir)
    before = rows_of_spark(jobs.point_in_time_training_set(spark, small_dir).drop("label"))
    cutoff, later = F.lit(CUTOFF), F.lit(dt.datetime(2024, 6, 1, tzinfo=UTC))

    class Changed(Tables):
        filings = t.filings.withColumns({c: F.when(F.col(c) < cutoff, F.col(c)).otherwise(later) for c in ("filed_at", "tier_3_at")})
        history = t.history.where(F.col("recorded_at") < cutoff).unionByName(
            t.history.withColumns({"state_id": F.col("state_id") + 10 ** 9, "recorded_at": later, "company_name": F.lit("X")}))
        reports = t.reports.withColumns({
            "resolved": F.lit(True), "tier_3": F.lit(True),
            "actual_end_date": F.when(F.col("actual_end_date") < "2023-12-31", F.col("actual_end_date")).otherwise(F.when(
                F.col("actual_end_date") < "2024-01-02", F.col("actual_end_date")).otherwise("2025-07-01"))})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "Tables", Changed)
        after = rows_of_spark(jobs.point_in_time_training_set(spark, small_dir).drop("label"))
    assert sorted(after, key=repr) == sorted(before, key=repr) and len(before) > 50


def _reports(spark, rows):
    """Made-up current shortage reports from (id, DIN, start, end)."""
    full = [(i, din, "{'label': 'shortage'}", start, None, end, "2024-06-15") for i, din, start, end in rows]
    return spark.createDataFrame(full, "id long, din string, type string, actual_start_date string, "
                                       "anticipated_start_date string, actual_end_date string, updated_date string")


SPANS = [(1, "1", "2024-01-01", "2024-02-01"), (2, "1", "2024-02-01", "2024-02-20"), (3, "01", "2024-01-15", "2024-01-20"),
         (4, "2", "2024-03-02", None), (5, "2", "2024-02-28", "2024-03-01"), (6, None, "2024-03-01", None),
         (7, "3", "2024-05-01", "2024-05-01"), (8, "3", "2024-05-03", "2024-04-01"), (9, "4", "2024-08-01", None), (10, "5", None, None)]


def test_open_shortages_by_month(spark):
    found = supply.open_shortages_by_month(_reports(spark, SPANS)).orderBy("month").collect()
    assert [(r["month"].month, r["open_reports"], r["drugs_short"]) for r in found] == [
        (1, 1, 1), (2, 1, 1), (3, 1, 0), (4, 2, 1), (5, 2, 1), (6, 2, 1)]
    assert supply.open_shortages_by_month(_reports(spark, SPANS).where("false")).isEmpty()


def test_shortage_periods_join_what_touches(spark):
    # A long report that started two months before still covers a gap.
    rows = SPANS + [(20, "6", "2024-01-01", "2024-04-01"), (21, "6", "2024-02-02", "2024-02-03"), (22, "6", "2024-03-30", "2024-05-01")]
    found = {(r["din"], str(r["period_start"])[:10], str(r["period_end"])[:10], r["reports"])
             for r in supply.shortage_periods(_reports(spark, rows)).collect()}
    assert found == {(1, "2024-01-01", "2024-02-20", 3), (2, "2024-02-28", "2024-03-01", 1), (2, "2024-03-02", "None", 1),
                     (6, "2024-01-01", "2024-05-01", 3)}


def test_duration_curve_counts_running_periods_at_risk(spark):
    # Made-up periods of 10, 20 and 20 days and two still running after 15 and 136 days; another class never ends.
    rows = [(1, "1", "2024-01-01", "2024-01-11"), (2, "2", "2024-01-01", "2024-01-21"), (3, "3", "2024-02-01", "2024-02-21"),
            (4, "4", "2024-05-31", None), (5, "5", "2024-01-31", "2024-07-01"), (6, "6", "2024-01-01", None)]
    classes = F.when(F.col("id") == 6, "NEVER ENDS").when(F.col("id") != 2, "A")
    reports = _reports(spark, rows + [(7, "2", None, None)]).withColumn("atc_description", F.when(F.col("id") == 7, "A").otherwise(classes))
    found = supply.shortage_duration_curve(reports).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == [("A", 10, 5, 1), ("A", 20, 3, 2)]
    assert [r["still_short_share"] for r in found] == pytest.approx([4 / 5, 4 / 5 / 3])
    assert supply.shortage_duration_curve(reports.where("false")).isEmpty()


def test_alternatives_have_the_same_ingredients(spark):
    product = "drug_code long, drug_identification_number string, company_name string, class_name string, src_seq long"
    products = spark.createDataFrame([
        (1, "1", "A", "Human", 1), (2, "2", "B", "Human", 2), (3, "3", "B", "Human", 3), (4, "4", None, "Human", 4),
        (5, "5", "C", "Veterinary", 5), (6, "6", "D", "Human", 6), (7, "7", "E", "Human", 7)], product)
    lines = [(1, 30), (1, 20), (2, 20), (2, 30), (2, 20), (3, 30), (3, 20), (4, 20), (4, 30), (5, 20), (5, 30), (6, 20), (7, None)]
    ingredients = spark.createDataFrame(lines, "drug_code long, active_ingredient_code long")
    combined = spark.createDataFrame(
        [(1, "shortage", "active_confirmed"), (3, "shortage", "active_confirmed"), (3, "shortage", "active_confirmed"),
         (2, "shortage", "resolved"), (7, "shortage", "active_confirmed"), (99, "shortage", "active_confirmed"),
         (None, "shortage", "active_confirmed")], "din long, report_type string, status string")
    found = supply.shortage_alternatives(combined, products, ingredients).collect()
    assert sorted(map(tuple, found)) == [(1, [20, 30], 2, 1), (3, [20, 30], 2, 1), (7, None, None, None), (99, None, None, None)]


def test_evaluation_compares_the_same_drugs(spark, small_dir):
    found = {r["features"]: r for r in jobs.point_in_time_evaluation(spark, small_dir).collect()}
    known, downloaded = found["as_known"], found["as_downloaded"]
    assert tuple(known)[1:4] == tuple(downloaded)[1:4] and known["holdout_rows"] > 0
    training = jobs.training_set(spark, small_dir)
    alone = evaluation.compare_training_sets(spark, {"one label": training.withColumn("label", F.lit(1))}).first()
    assert alone["auc"] is None and alone["positives"] == alone["holdout_rows"]


def test_both_training_sets_share_the_parsed_reports(spark, small_dir, monkeypatch):
    reads, latest = [], reports.latest_per_key
    monkeypatch.setattr(reports, "latest_per_key", lambda *given: reads.append(given) or latest(*given))
    monkeypatch.setattr(evaluation, "compare_training_sets", lambda spark, sets, materialize: sets)
    sets = jobs.point_in_time_evaluation(spark, small_dir)
    assert len(reads) == 1
    for name, alone in {"as_downloaded": jobs.training_set, "as_known": jobs.point_in_time_training_set}.items():
        assert sorted(map(tuple, sets[name].collect())) == sorted(map(tuple, alone(spark, small_dir).collect()))
