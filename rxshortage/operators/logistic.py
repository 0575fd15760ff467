"""Logistic regressions of several regularisation strengths, fitted together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _loss_sums(matrix: DataFrame, points: np.ndarray) -> np.ndarray:
    """Weighted loss, gradient and curvature at each point, summed over the rows: one per line.

    Every task adds up its own rows, so what is shuffled and collected depends on the
    number of inputs and not on that of rows.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            inputs = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            x = np.hstack([np.ones((len(inputs), 1)), inputs])
            label, weight = (batch.column(i).to_numpy() for i in (1, 2))
            found = []
            for margin in (x @ points.T).T:
                p = np.exp(-np.logaddexp(0.0, -margin))
                curvature = x.T @ (x * (weight * p * (1 - p))[:, None])
                loss = weight @ (np.logaddexp(0.0, margin) - label * margin)
                found.append(np.concatenate([[loss], x.T @ (weight * (p - label)), curvature.ravel()]))
            sums = sums + np.concatenate(found)
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["at", "value"])
    rows = matrix.select("features", F.col("label").cast("double"), F.col("weight").cast("double"))
    total = rows.mapInArrow(add, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(total.collect())]).reshape(len(points), -1)


def fit_strengths(matrix: DataFrame, strengths: Sequence[float], max_iter: int = 100,
                  tol: float = 1e-13) -> list[np.ndarray]:
    """Per strength ``c``, the intercept and coefficients that minimise
    ``c * sum_i weight_i * logloss_i + |coef|^2 / 2``.

    ``matrix`` has ``features``, ``label`` and ``weight`` and should be materialised: each
    Newton step is one pass over it that serves all strengths. A step that does not lower
    the objective is halved.
    """
    size = 1 + len(matrix.select("features").first()[0])
    penalty = np.eye(size)
    penalty[0, 0] = 0.0
    points = np.zeros((len(strengths), size))
    steps, best = np.zeros_like(points), np.full(len(strengths), np.inf)
    active = list(range(len(strengths)))
    for _ in range(max_iter):
        unfinished = []
        for i, sums in zip(active, _loss_sums(matrix, points[active])):
            c, slope = strengths[i], penalty @ points[i]
            value = c * sums[0] + points[i] @ slope / 2
            if value > best[i] * (1 + 1e-12):
                steps[i] /= 2
                points[i] -= steps[i]
                unfinished.append(i)
                continue
            gradient = c * sums[1:size + 1] + slope
            steps[i] = -np.linalg.solve(c * sums[size + 1:].reshape(size, size) + penalty, gradient)
            points[i] += steps[i]
            best[i] = value
            if -gradient @ steps[i] > tol * value:
                unfinished.append(i)
        active = unfinished
        if not active:
            break
    return list(points)
