"""Small made-up rows with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxshortage import jobs, schemas
from rxshortage.functions import literal_field
from rxshortage.operators.roc import threshold_metrics
from rxshortage.plans import evaluation, files
from rxshortage.plans import model as m
from rxshortage.plans.parity import missing_as_null
from rxshortage.sources.tables import Tables


@pytest.mark.parametrize("cell, label", [
    ("{'label': 'shortage'}", "shortage"),
    ("{'label': 'shortage'} trailing", None),
    ("{'label': 'shortage'}}", None),
    ("{'label': 'a'}, {'label': 'b'}", None),
    ("{1: 'a', 'label': 'shortage'}", "shortage"),
    ("{'label': 3}", None),
    ("[{'label': 'a'}]", None),
])
def test_whole_cell_must_be_one_dictionary(spark, cell, label):
    row = spark.createDataFrame([(cell,)], "cell string").select(literal_field("cell", "label")).first()
    assert row[0] == label


def test_scored_drugs_are_counted_over_current_versions(spark):
    # Report 1 changed its DIN from 100 to 200; report 2 has none.
    old, new = "2024-01-01T00:00:00-05:00", "2024-02-01T00:00:00-05:00"
    columns = schemas.TABLES["shortage_reports"]
    rows = [{"id": 1, "din": "100", "updated_date": old}, {"id": 1, "din": "200", "updated_date": new},
            {"id": 2, "din": "N/A", "updated_date": new}, {"id": 3, "din": "0200.0", "updated_date": new}]
    tables = Tables(spark, "")
    for name, schema in schemas.TABLES.items():
        tables._cache[name] = spark.createDataFrame([], schema)
    tables._cache["shortage_reports"] = spark.createDataFrame(rows, columns)
    counts = {r.table_name: r.row_count for r in files.table_row_counts(spark, tables).collect()}
    assert counts["shortage_reports"] == 4 and counts["current_reports"] == 3 and counts["drug_scores"] == 1


def test_words_for_missing_values(spark):
    rows = [("N/A", 1), ("", 2), ("NaN", 3), ("null", 4), ("00123", 5), ("Not Applicable", 6), (None, 7)]
    found = missing_as_null(spark.createDataFrame(rows, "din string, id int")).collect()
    assert [r.din for r in found] == [None, None, None, None, "00123", "Not Applicable", None]


def test_confusion_counts_and_ratios(spark):
    rows = [(0.9, 1), (0.8, 0), (0.6, 1), (0.5, 1), (0.1, 0)]  # a score at the threshold is not above it
    r = threshold_metrics(spark.createDataFrame(rows, "risk_score double, label int"), [0.5]).first()
    assert (r.tp, r.fp, r.tn, r.fn) == (2, 1, 1, 1)
    assert r.recall == pytest.approx(2 / 3) and r.precision == pytest.approx(2 / 3) and r.accuracy == pytest.approx(0.6)


def test_importance_orders_by_size(spark):
    rows = [(-1, "intercept", 9.0), (0, "a", 0.5), (1, "b", -2.0), (2, "c", 0.0)]
    found = evaluation.feature_importance(spark.createDataFrame(rows, "position int, feature string, coefficient double"))
    assert [(r["rank"], r.feature, r.importance, r.direction) for r in found.orderBy("rank").collect()] == [
        (1, "b", 2.0, "lowers"), (2, "a", 0.5, "raises"), (3, "c", 0.0, "none")]


def test_score_formula(spark):
    model = m.RiskModel(features=["prior_shortage_count"], means=[2.0], scales=[4.0], coefficients=[1.5],
                        intercept=-0.5, top_classes=[])
    row = spark.createDataFrame([(10,)], "prior_shortage_count long").select(m.risk_score(model)).first()
    assert row[0] == pytest.approx(1 / (1 + 2.718281828459045 ** -(1.5 * 2 - 0.5)))


def test_backtest_and_holdout_use_the_same_rows(spark, small_dir):
    r = jobs.holdout_evaluation(spark, small_dir).first()
    year = jobs.rolling_cutoff_backtest(spark, small_dir).where(F.col("cutoff") == F.lit(dt.datetime(2024, 1, 1))).first()
    assert r.holdout_rows == year.holdout_rows == r.tp + r.fp + r.tn + r.fn
    assert r.auc == pytest.approx(year.auc) and r.recall == pytest.approx(year.recall)


def test_calibration_bands(spark):
    rows = [(0.3, 1), (0.2999999999999999, 0), (1.0, 1), (0.95, 0), (0.0, 0)]
    found = evaluation.score_calibration(spark.createDataFrame(rows, "risk_score double, label int")).collect()
    drugs = {r.band: r.drugs for r in found}
    assert drugs == {0: 1, 1: 0, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 2}
    top = next(r for r in found if r.band == 9)
    assert top.mean_score == pytest.approx(0.975) and top.observed_rate == 0.5
    assert next(r for r in found if r.band == 5).mean_score is None


def test_repeated_ids_are_marked_without_moving_other_rows(spark):
    from rxshortage.plans import reports
    rows = spark.range(-3000, 3000).selectExpr("id", "'x' AS text")
    rows = rows.unionByName(rows.where("id % 7 = 0"))
    marked = reports.mark_repeated(rows, reports.repeated_ids(rows))
    found = marked.collect()
    assert len(found) == rows.count() and all(r["_repeated"] == (r["id"] % 7 == 0) for r in found)
    alone = marked._jdf.queryExecution().optimizedPlan().children().head().toString()  # the rows whose bit is unset
    assert "getbit" in alone and "(id#" not in alone.split("Join ")[1].splitlines()[0].replace("xxhash64(id#", "")
