"""Training runs, the hash hold-out split, and model evaluation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxshortage.operators.roc import exact_auc, ratio_columns, threshold_metrics
from rxshortage.plans import model as m
from rxshortage.plans.features import top_classes, training_set

# Held-out share: DINs whose MD5 hex digest starts below '33' (51 of 256 prefixes, ~20%).
HOLDOUT_PREFIX = "33"
DEFAULT_THRESHOLDS = (0.3, 0.5, 0.7)
# Yearly cutoffs of the backtest: 1 January 00:00 UTC of each year.
BACKTEST_YEARS = (2019, 2020, 2021, 2022, 2023, 2024)
# Inverse regularisation strengths to choose from, and what a simpler model may lose in area.
STRENGTHS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
AUC_TOLERANCE = 0.001

Materialize = Callable[[DataFrame], DataFrame]


def _held_out() -> Column:
    """Whether a drug is held out, by a hash of its DIN alone."""
    return F.substring(F.md5(F.col("din").cast("string")), 1, 2) < F.lit(HOLDOUT_PREFIX)


def holdout_split(training: DataFrame) -> DataFrame:
    """Marks about a fifth of training drugs 'holdout' by a hash of the DIN alone."""
    return training.select("din", "label", F.when(_held_out(), "holdout").otherwise("train").alias("split"))


def _model_inputs(training: DataFrame, materialize: Materialize | None) -> tuple[DataFrame, DataFrame]:
    """The feature matrix of ``training`` and the scaling statistics behind it."""
    vocab = m.vocabulary(training)
    stats = m.feature_scaling_stats(training, vocab)
    if materialize is not None:
        stats = materialize(stats)
    matrix = m.feature_matrix(training, stats)
    if materialize is not None:
        matrix = materialize(matrix)
    return matrix, stats


def fit_on(training: DataFrame, top: DataFrame, materialize: Materialize | None = None) -> m.RiskModel:
    """Vocabulary, scaling, balanced weights and the fit, all from ``training``."""
    return m.fit_risk_model(*_model_inputs(training, materialize), top)


def score_training(training: DataFrame, model: m.RiskModel) -> DataFrame:
    return m.score_drugs(training, model).select("din", "label", "risk_score")


def eval_auc(spark: SparkSession, training: DataFrame, model: m.RiskModel) -> DataFrame:
    """Rows, positives and exact ROC area of the model on its own training drugs."""
    rows, pos, auc = exact_auc(score_training(training, model))
    return spark.createDataFrame([(rows, pos, auc)], "rows bigint, positives bigint, auc double")


def eval_threshold_metrics(training: DataFrame, model: m.RiskModel,
                           thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    return threshold_metrics(score_training(training, model), thresholds)


def feature_importance(coefficients: DataFrame) -> DataFrame:
    """Inputs ranked by absolute standardised coefficient, the intercept left out.

    The table has one row per model input (k + 7 at most), so its rank window is small.
    """
    rows = coefficients.where(F.col("position") >= 0)
    importance = F.abs("coefficient")
    direction = (F.when(F.col("coefficient") > 0, F.lit("raises"))
                 .when(F.col("coefficient") < 0, F.lit("lowers")).otherwise(F.lit("none")))
    rank = F.row_number().over(Window.orderBy(F.desc(importance), F.asc("position")))
    return rows.select(rank.cast("int").alias("rank"), "feature", "coefficient",
                       importance.alias("importance"), direction.alias("direction"))


def _holdout_scored(facts: DataFrame, cutoff: dt.datetime, materialize: Materialize | None):
    top = top_classes(facts, cutoff)
    if materialize is not None:
        top = materialize(top)
    training = training_set(facts, cutoff, top, materialize)
    if materialize is not None:
        training = materialize(training)
    return training, training.where(~_held_out()), training.where(_held_out()), top


def holdout_metrics(spark: SparkSession, held_scored: DataFrame) -> DataFrame:
    """One row of held-out AUC and threshold-0.5 metrics."""
    rows, pos, auc = exact_auc(held_scored)
    counts = threshold_metrics(held_scored, [0.5]).select("tp", "fp", "tn", "fn")
    out = counts.select(F.lit(rows).cast("bigint").alias("holdout_rows"),
                        F.lit(pos).cast("bigint").alias("positives"),
                        F.lit(auc).cast("double").alias("auc"), "tp", "fp", "tn", "fn")
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return out.select("holdout_rows", "positives", "auc", "tp", "fp", "tn", "fn",
                      F.try_divide(tp, tp + fn).alias("recall"),
                      F.try_divide(tp, tp + fp).alias("precision"),
                      F.try_divide(tp + tn, F.col("holdout_rows").cast("double")).alias("accuracy"))


def holdout_evaluation(spark: SparkSession, facts: DataFrame, cutoff: dt.datetime,
                       materialize: Materialize | None = None) -> DataFrame:
    """Fit on non-held-out drugs, score held-out drugs, report the published metrics."""
    _, train_rows, held, top = _holdout_scored(facts, cutoff, materialize)
    model = fit_on(train_rows, top, materialize)
    return holdout_metrics(spark, score_training(held, model))


def compare_training_sets(spark: SparkSession, sets: dict[str, DataFrame],
                          materialize: Materialize | None = None) -> DataFrame:
    """Held-out metrics of a model per training set, over the drugs that all sets share.

    The same drugs are fitted on and held out each time, so only feature values make a
    difference. Where the drugs fitted on have a single label, the metrics are null. The
    sets are evaluated side by side, as the passes of one fit leave most cores idle.
    """
    unlisted = spark.createDataFrame([], "rank int, atc_description string")  # models used here and not saved need no class list

    def evaluated(name: str) -> DataFrame:
        training = sets[name]
        for other in sets.values():
            training = training.join(other.select("din"), "din", "left_semi") if other is not sets[name] else training
        if materialize is not None:
            training = materialize(training)
        fitted, held = training.where(~_held_out()), training.where(_held_out())
        rows, labels = fitted.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
        if labels == 2:
            model = fit_on(fitted, unlisted, materialize)
            metrics = holdout_metrics(spark, score_training(held, model))
        else:
            empty = [F.lit(None).cast("double").alias(c) for c in ("auc", "recall", "precision", "accuracy")]
            metrics = held.agg(F.count(F.lit(1)).alias("holdout_rows"), F.count_if(F.col("label") == 1).alias("positives")
                               ).select("*", *empty)
        return metrics.select(F.lit(name).alias("features"), F.lit(rows).cast("bigint").alias("training_rows"),
                              "holdout_rows", "positives", "auc", "recall", "precision", "accuracy")
    with ThreadPool(len(sets)) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(evaluated), sets, chunksize=1))


def holdout_scores(facts: DataFrame, cutoff: dt.datetime,
                   materialize: Materialize | None = None) -> DataFrame:
    """Held-out drugs with label and score under a model fitted on the rest."""
    _, train_rows, held, top = _holdout_scored(facts, cutoff, materialize)
    model = fit_on(train_rows, top, materialize)
    return score_training(held, model)


def score_calibration(scored: DataFrame) -> DataFrame:
    """Ten score bands: drugs, their mean score, and the share really reported again.

    Band b holds scores from b/10 up to (b+1)/10; a score of exactly 1 is in band 9. An
    empty band has 0 drugs and no other figures.
    """
    band = sum((F.col("risk_score") >= F.lit(b / 10)).cast("int") for b in range(1, 10))
    found = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("drugs"), F.avg("risk_score").alias("mean_score"), F.avg("label").alias("observed_rate"))
    bands = scored.sparkSession.range(10).select(F.col("id").cast("int").alias("band"))
    return bands.join(found, "band", "left").select(
        "band", F.coalesce("drugs", F.lit(0)).cast("bigint").alias("drugs"), "mean_score", "observed_rate")


def rolling_cutoff_backtest(spark: SparkSession, facts: DataFrame,
                            years: Sequence[int] = BACKTEST_YEARS,
                            materialize: Materialize | None = None) -> DataFrame:
    """Time-split training and held-out evaluation at each yearly cutoff.

    Each cutoff is a separate distributed fit; a cutoff whose training part holds a
    single label gets null metrics.
    """
    results = []
    for year in years:
        cutoff = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
        training, train_rows, held, top = _holdout_scored(facts, cutoff, materialize)
        sizes = training.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("p")).first()
        held_n = held.count()
        train_labels = train_rows.agg(F.count_distinct("label")).first()[0]
        auc = recall = precision = None
        if train_labels == 2:
            model = fit_on(train_rows, top, materialize)
            scored = score_training(held, model)
            _, _, auc = exact_auc(scored)
            ratios = threshold_metrics(scored, [0.5]).select(*ratio_columns()[:2]).first()
            recall, precision = ratios.recall, ratios.precision
        results.append((cutoff, int(sizes.n), int(sizes.p), int(held_n), auc, recall, precision))
    return spark.createDataFrame(results, "cutoff timestamp, training_rows bigint, positives bigint, "
                                          "holdout_rows bigint, auc double, recall double, precision double")


def tune_risk_model(spark: SparkSession, training: DataFrame, materialize: Materialize,
                    strengths: Sequence[float] = STRENGTHS, folds: int = 5, parallelism: int = 4) -> DataFrame:
    """Mean cross-validated and held-out area per regularisation strength, and the one to choose.

    Folds come from a hash of the DIN and leave the held-out drugs aside. The strongest
    regularisation within ``AUC_TOLERANCE`` of the best mean is chosen; held-out areas have
    no say. An area is null where the rows fitted on or scored lack a label. The fits of
    all strengths share their passes over a fold; ``parallelism`` folds run side by side.
    """
    fold = F.conv(F.substring(F.md5(F.col("din").cast("string")), -2, 2), 16, 10).cast("int") % folds
    parts = materialize(training.withColumn("fold", F.when(~_held_out(), fold)))
    splits = [(parts.where(F.col("fold") != i), parts.where(F.col("fold") == i)) for i in range(folds)]
    splits.append((parts.where(F.col("fold").isNotNull()), parts.where(F.col("fold").isNull())))

    def areas(split: tuple[DataFrame, DataFrame]) -> list[float | None]:
        fitted, scored = split
        if any(rows.agg(F.count_distinct("label")).first()[0] < 2 for rows in split):
            return [None] * len(strengths)
        models = m.fit_strengths(*_model_inputs(fitted, materialize), strengths)
        scores = materialize(scored.select("label", *[m.risk_score(model).alias(f"score_{i}") for i, model in enumerate(models)]))
        return [exact_auc(scores, f"score_{i}")[2] for i in range(len(models))]
    with ThreadPool(parallelism) as pool:
        *validated, held = pool.map(inheritable_thread_target(spark)(areas), splits, chunksize=1)
    known = [[a for a in of_strength if a is not None] for of_strength in zip(*validated)]
    means = [sum(a) / len(a) if a else None for a in known]
    best = max((a for a in means if a is not None), default=None)
    chosen = min((c for c, a in zip(strengths, means) if a is not None and a >= best - AUC_TOLERANCE), default=None)
    return spark.createDataFrame([(c, a, c == chosen, h) for c, a, h in zip(strengths, means, held)],
                                 "c double, mean_auc double, chosen boolean, holdout_auc double")


def _holdout_split_sql() -> str:
    from rxshortage.plans.features import TRAINING_SET_SQL
    return f"""SELECT din, label, CASE WHEN substr(md5(CAST(din AS VARCHAR)), 1, 2) < '{HOLDOUT_PREFIX}'
                             THEN 'holdout' ELSE 'train' END AS split
FROM ({TRAINING_SET_SQL})"""


# Reference SQL (DuckDB) of the split, used by the tests.
HOLDOUT_SPLIT_SQL = _holdout_split_sql()
