"""Properties of the main jobs: partitioning does not change results; splits add up."""

from pyspark.sql import functions as F

from compare import rows_of_spark, same_rows
from rxshortage.plans import combined, features, reports
from rxshortage.sources.tables import Tables


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    t = Tables(spark, small_dir)
    a = combined.combined_dataset(t.reports, t.products, t.ingredients)
    b = combined.combined_dataset(t.reports.repartition(11, "din"), t.products.repartition(3),
                                  t.ingredients.repartition(5))
    ok, msg = same_rows(rows_of_spark(a), rows_of_spark(b))
    assert ok, msg


def test_enrichment_keeps_one_row_per_current_report(spark, odd_dir):
    t = Tables(spark, odd_dir)
    current = reports.current_reports(t.reports)
    comb = combined.combined_dataset(t.reports, t.products, t.ingredients)
    assert comb.count() == current.count() == t.reports.select("id").distinct().count()


def test_time_split_sides_add_up(spark, odd_dir):
    t = Tables(spark, odd_dir)
    split = features.time_split(reports.report_start_dates(reports.current_reports(t.reports)))
    sides = {r.side: r.n for r in split.groupBy("side").agg(F.count("*").alias("n")).collect()}
    assert set(sides) <= {"history", "future", "undated"}
    assert sum(sides.values()) == t.reports.select("id").distinct().count()


def test_future_reports_never_change_training_features(spark, small_dir):
    t = Tables(spark, small_dir)
    facts = combined.with_start_date(combined.combined_dataset(t.reports, t.products, t.ingredients))
    cutoff = features.cutoff_literal(features.DEFAULT_CUTOFF)
    # Made-up edit: every report at or after the cutoff is relabelled and flagged severe.
    edited = facts.withColumn("tier_3", F.when(F.col("start_date") >= cutoff, True).otherwise(F.col("tier_3"))) \
        .withColumn("report_type", F.when(F.col("start_date") >= cutoff, "shortage").otherwise(F.col("report_type")))
    cols = [c for c in features.FEATURE_COLUMNS]
    a = features.training_set(facts).select(*cols)
    b = features.training_set(edited).select(*cols)
    ok, msg = same_rows(rows_of_spark(a), rows_of_spark(b))
    assert ok, msg
