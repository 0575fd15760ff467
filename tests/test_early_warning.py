"""Monthly scores from what was on record, and the choice of the regularisation strength."""

import datetime as dt
import hashlib

import numpy as np
import pytest
from rxshortage import jobs
from rxshortage.plans import evaluation, features
from rxshortage.sources.tables import Tables

UTC = dt.timezone.utc


def _area(fitted, scored, c):
    """Held-out area of a logistic regression fitted by Newton's method."""
    buckets = sorted(set(fitted["class_bucket"]))

    def inputs(rows):
        numbers = rows[["prior_shortage_count", "prior_discontinuation_count", "prior_tier3_count", "manufacturer_count",
                        "days_since_last_shortage", "resolved_rate"]].fillna(0).to_numpy(float)
        return np.hstack([numbers, np.array([[b == own for b in buckets] for own in rows["class_bucket"]], dtype=float)])
    x, y = inputs(fitted), fitted["label"].to_numpy(float)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1
    with_one = lambda a: np.hstack([(a - mean) / scale, np.ones((len(a), 1))])
    x, weight = with_one(x), np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (1 - y).sum())
    w, ridge = np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 0)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = c * x.T @ (weight * (p - y)) + ridge * w
        w -= np.linalg.solve(c * (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
    s, truth = with_one(inputs(scored)) @ w, scored["label"].to_numpy() == 1
    gaps = np.round(s[truth][:, None] - s[~truth], 7)
    return ((gaps > 0) + (gaps == 0) / 2).mean()


def test_tuning_matches_newton_fits(spark, small_dir):
    materialize = jobs.materializer(spark)
    training = materialize(jobs.training_set(spark, small_dir))
    strengths = (0.01, 1.0)
    found = evaluation.tune_risk_model(spark, training, materialize, strengths).orderBy("c").collect()
    rows = training.toPandas()
    digests = [hashlib.md5(str(din).encode()).hexdigest() for din in rows["din"]]
    held, fold = np.array([d[:2] < "33" for d in digests]), np.array([int(d[-2:], 16) % 5 for d in digests])
    for r, c in zip(found, strengths):
        areas = [_area(rows[~held & (fold != i)], rows[~held & (fold == i)], c) for i in range(5)]
        assert r["mean_auc"] == pytest.approx(np.mean(areas), abs=1e-4)
        assert r["holdout_auc"] == pytest.approx(_area(rows[~held], rows[held], c), abs=1e-4)
    assert sum(r["chosen"] for r in found) == 1
    one_label = evaluation.tune_risk_model(spark, training.where("label = 1"), materialize, strengths)
    assert [tuple(r)[1:] for r in one_label.collect()] == [(None, False, None)] * 2
