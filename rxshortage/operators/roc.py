"""Areas under the ROC curve and threshold metrics of scored, labelled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_auc(scored: DataFrame, score: str = "risk_score", label: str = "label") -> tuple[int, int, float | None]:
    """(rows, positives, area) with ties counted one half; area is None with one label.

    MLlib's evaluator without down-sampling (``numBins=0``) sorts the distinct
    scores across the cluster and integrates the curve through every threshold,
    which equals the probability that a random positive outscores a random negative.
    """
    data = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1.0).alias("p")).first()
    n, p = int(counts.n), int(counts.p)
    if p == 0 or p == n:
        return n, p, None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y",
                                              metricName="areaUnderROC", numBins=0)
    return n, p, float(evaluator.evaluate(data))


def binned_auc(scored: DataFrame, bins: int = 10000, score: str = "risk_score",
               label: str = "label") -> DataFrame:
    """Area under the ROC curve from equal-width score bins over [0, 1].

    Pairs in different bins are ordered exactly; pairs sharing a bin count one half,
    so the error is at most half the share of positive-negative pairs inside a bin.
    The per-bin counts are at most ``bins`` rows, so the running sums run over a
    bounded table. Returns (rows, bins, auc_estimate).
    """
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(bins)), F.lit(0)), F.lit(bins - 1))
    per_bin = (scored.select(b.cast("bigint").alias("bin"), F.col(label).cast("int").alias("y"))
               .groupBy("bin").agg(F.count_if(F.col("y") == 1).alias("pos"),
                                   F.count_if(F.col("y") != 1).alias("neg")))
    below = F.coalesce(F.sum("neg").over(Window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    pairs = per_bin.select("pos", "neg", below.alias("neg_below"))
    out = pairs.agg(F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("p"),
                    F.sum("neg").alias("q"),
                    F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("w"))
    auc = F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("w") / (F.col("p") * F.col("q")))
    return out.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("holdout_rows"),
                      F.lit(bins).cast("bigint").alias("bins"), auc.cast("double").alias("auc_estimate"))


def threshold_metrics(scored: DataFrame, thresholds: Sequence[float], score: str = "risk_score",
                      label: str = "label") -> DataFrame:
    """Confusion counts, recall, precision and accuracy at each threshold, one pass.

    A row is predicted positive when its score is strictly above the threshold; a
    ratio with a zero denominator is null.
    """
    s, y = F.col(score), F.col(label) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pred = s > F.lit(float(t))
        aggs += [F.count_if(pred & y).alias(f"tp{i}"), F.count_if(pred & ~y).alias(f"fp{i}"),
                 F.count_if(~pred & ~y).alias(f"tn{i}"), F.count_if(~pred & y).alias(f"fn{i}")]
    one = scored.agg(*aggs)
    rows = [F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                     F.col(f"fp{i}").alias("fp"), F.col(f"tn{i}").alias("tn"),
                     F.col(f"fn{i}").alias("fn")) for i, t in enumerate(thresholds)]
    out = one.select(F.inline(F.array(*rows)))
    return out.select("threshold", "tp", "fp", "tn", "fn", *ratio_columns())


def ratio_columns() -> list:
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return [F.try_divide(tp, tp + fn).alias("recall"), F.try_divide(tp, tp + fp).alias("precision"),
            F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy")]
