"""The risk model against a NumPy Newton solve of its objective, and persistence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxshortage import jobs
from rxshortage.operators import logistic
from rxshortage.plans import evaluation, features
from rxshortage.plans import model as m
from rxshortage.sources.tables import Tables


def _newton(x, y, w, iters=50):
    """Minimises sum_i w_i * logloss_i + |coef|^2 / 2 with an unpenalised intercept."""
    a = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(a.shape[1])
    penalty = np.eye(a.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (w * (p - y)) + penalty @ beta
        hess = a.T @ (a * (w * p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hess, grad)
    return beta


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    facts, top, training, materialize = jobs._training(spark, small_dir)
    stats = materialize(m.feature_scaling_stats(training))
    matrix = materialize(m.feature_matrix(training, stats))
    model = m.fit_risk_model(matrix, stats, top)
    return facts, top, training, matrix, model


def test_fit_matches_newton_solution(trained):
    _, _, _, matrix, model = trained
    rows = matrix.orderBy("din").collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    w = np.array([r.weight for r in rows])
    beta = _newton(x, y, w)
    ours = np.array([model.intercept] + model.coefficients)
    p_ref = 1 / (1 + np.exp(-(beta[0] + x @ beta[1:])))
    p_ours = 1 / (1 + np.exp(-(ours[0] + x @ ours[1:])))
    # The fit stops at the solver's own accuracy.
    assert np.max(np.abs(p_ref - p_ours)) < 1e-5
    assert np.max(np.abs(beta - ours)) < 1e-3


def test_strengths_share_their_passes(spark, trained):
    _, _, _, matrix, _ = trained
    strengths = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
    sc = spark.sparkContext
    sc.setJobGroup("strengths", "fits of all strengths")
    try:
        found = logistic.fit_strengths(matrix, strengths)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    rows = matrix.collect()
    x, y, w = (np.array([r[c] for r in rows], dtype=float) for c in ("features", "label", "weight"))
    for c, ours in zip(strengths, found):
        assert ours == pytest.approx(_newton(x, y, c * w), abs=1e-6)
    # One fit after the other takes hundreds of jobs.
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("strengths")) < 60


def test_balanced_weights_sum_to_rows(trained):
    _, _, _, matrix, _ = trained
    agg = matrix.groupBy("label").agg(F.sum("weight").alias("w"), F.count("*").alias("n")).collect()
    n = sum(r.n for r in agg)
    for r in agg:
        assert r.w == pytest.approx(n / 2)


def test_saved_model_scores_identically(spark, trained, tmp_path):
    facts, top, _, _, model = trained
    path = str(tmp_path / "model")
    m.save_model(model, path, spark)
    loaded = m.load_model(spark, path)
    scoring = features.drug_features(facts, top)
    before = {r.din: r.risk_score for r in m.score_drugs(scoring, model).select("din", "risk_score").collect()}
    after = {r.din: r.risk_score for r in m.score_drugs(scoring, loaded).select("din", "risk_score").collect()}
    assert before == after
    assert loaded.top_classes == model.top_classes


def test_unseen_bucket_encodes_as_zeros(spark, trained):
    _, _, _, _, model = trained
    row = spark.createDataFrame([(1, "NEVER SEEN")], "din long, class_bucket string")
    for name in model.features[len(m.NUMERIC_FEATURES):]:
        value = row.select(m._input_column(name).alias("v")).first().v
        assert value == 0.0


def test_single_label_training_set_is_rejected(spark, trained):
    _, _, training, _, _ = trained
    one_label = training.withColumn("label", F.lit(1))
    stats = m.feature_scaling_stats(one_label)
    with pytest.raises(Exception):
        m.feature_matrix(one_label, stats).collect()
    with pytest.raises(ValueError):
        m.fit_risk_model(m.feature_matrix(training, stats).withColumn("label", F.lit(1)), stats)


def test_exact_auc_counts_ties_half(spark):
    rows = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.5, 0)]
    df = spark.createDataFrame(rows, "risk_score double, label int")
    from rxshortage.operators.roc import binned_auc, exact_auc
    n, p, auc = exact_auc(df)
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert (n, p) == (5, 2) and auc == pytest.approx(want)
    assert binned_auc(df, 1000).first().auc_estimate == pytest.approx(want)


def test_holdout_split_depends_on_din_only(spark, small_dir):
    facts = jobs._facts(Tables(spark, small_dir))
    training = features.training_set(facts)
    a = {r.din: r.split for r in evaluation.holdout_split(training).collect()}
    b = {r.din: r.split for r in evaluation.holdout_split(training.repartition(7)).collect()}
    assert a == b
    share = sum(v == "holdout" for v in a.values()) / len(a)
    assert 0.1 < share < 0.3
