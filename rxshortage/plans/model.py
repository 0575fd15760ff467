"""Model inputs, scaling, class-balanced logistic regression, saving and scoring.

Fitting uses MLlib's ``LogisticRegression``, whose objective is
``(1 / sum(w)) * sum_i w_i * logloss_i + regParam / 2 * |coef|^2`` with an
unpenalised intercept. Balanced weights sum to n, so ``regParam = 1 / n`` makes
it the objective ``sum_i w_i * logloss_i + |coef|^2 / 2`` (inverse regularisation
C = 1) that the risk model is defined by. Inputs are standardised here with the
population deviation, so MLlib's own standardisation is switched off.

Scoring needs only a handful of numbers (means, scales, coefficients), which are
inlined into one column expression: no vector assembly and no Python on the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from rxshortage.operators import logistic
from rxshortage.operators.ranking import global_rank

# Numeric model inputs, in model order; class indicators follow them.
NUMERIC_FEATURES = [
    "prior_shortage_count", "prior_discontinuation_count", "prior_tier3_count",
    "manufacturer_count", "days_since_last_shortage", "resolved_rate",
]
CLASS_PREFIX = "class_"


@dataclass
class RiskModel:
    """Everything scoring needs: input order, scaling, coefficients and top classes."""

    features: list[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float
    top_classes: list[str] = field(default_factory=list)
    fitted: LogisticRegressionModel | None = None

    @property
    def vocabulary(self) -> list[str]:
        return [f[len(CLASS_PREFIX):] for f in self.features[len(NUMERIC_FEATURES):]]


def _input_column(name: str) -> Column:
    """Raw value of one model input; nulls are 0."""
    if name in NUMERIC_FEATURES:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    bucket = name[len(CLASS_PREFIX):]
    return F.when(F.col("class_bucket") == F.lit(bucket), F.lit(1.0)).otherwise(F.lit(0.0))


def vocabulary(training: DataFrame) -> list[str]:
    """Distinct class buckets of the training rows in ascending binary order.

    Buckets are the top classes plus OTHER, so this is at most k + 1 strings.
    """
    rows = training.select("class_bucket").distinct().orderBy("class_bucket").collect()
    return [r[0] for r in rows]


def input_names(vocab: list[str]) -> list[str]:
    return NUMERIC_FEATURES + [CLASS_PREFIX + b for b in vocab]


def feature_scaling_stats(training: DataFrame, vocab: list[str] | None = None) -> DataFrame:
    """(position, feature, mean, scale) of every model input over the training rows.

    One aggregation computes all means and population deviations; a zero deviation
    becomes scale 1, as for a constant column.
    """
    vocab = vocabulary(training) if vocab is None else vocab
    names = input_names(vocab)
    aggs = []
    for i, name in enumerate(names):
        x = _input_column(name)
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    one = training.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"),
                     F.col(f"m{i}").alias("mean"),
                     F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"))
            for i, name in enumerate(names)]
    return one.select(F.inline(F.array(*rows))).select(
        F.col("position").cast("int"), "feature", "mean", "scale")


def _scaled_inputs(names: list[str], means: list[float], scales: list[float]) -> list[Column]:
    return [(_input_column(n) - F.lit(m)) / F.lit(s) for n, m, s in zip(names, means, scales)]


def _collect_stats(stats: DataFrame) -> tuple[list[str], list[float], list[float]]:
    rows = stats.orderBy("position").collect()  # one row per model input
    return [r.feature for r in rows], [r.mean for r in rows], [r.scale for r in rows]


def feature_matrix(training: DataFrame, stats: DataFrame) -> DataFrame:
    """Standardised inputs, label and balanced weight per training drug.

    ``weight = n / (2 * n_label)``. A training set holding a single label value has
    no balanced weighting; the job raises an error when it runs.
    """
    names, means, scales = _collect_stats(stats)
    label_counts = training.groupBy("label").agg(F.count(F.lit(1)).alias("_n_label"))
    n_total = training.agg(F.count(F.lit(1))).scalar()
    n_labels = training.agg(F.count_distinct("label")).scalar()
    joined = training.join(F.broadcast(label_counts), "label")  # at most two rows
    weight = (F.when(n_labels < 2, F.raise_error(F.lit(
        "training set holds a single label value; the model cannot be fitted")))
        .otherwise(n_total / (F.lit(2.0) * F.col("_n_label"))))
    return joined.select("din", F.array(*_scaled_inputs(names, means, scales)).alias("features"),
                         F.col("label").cast("int"), weight.cast("double").alias("weight"))


def fit_risk_model(matrix: DataFrame, stats: DataFrame, top: DataFrame | None = None,
                   max_iter: int = 1000, tol: float = 1e-10, c: float = 1.0) -> RiskModel:
    """Fits the weighted L2 logistic regression on a feature matrix.

    ``c`` is the inverse strength of the regularisation: it multiplies the weighted losses.

    The matrix should be materialised (checkpointed) by the caller: L-BFGS passes
    over it once per iteration.
    """
    names, means, scales = _collect_stats(stats)
    summary = matrix.agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"),
                         F.count_distinct("label").alias("labels")).first()
    if summary.n == 0 or summary.labels < 2:
        raise ValueError("training set holds a single label value; the model cannot be fitted")
    data = matrix.select(array_to_vector("features").alias("features"),
                         F.col("label").cast("double").alias("label"), "weight")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1.0 / (c * summary.w), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    fitted = lr.fit(data)
    intercept, coefficients = float(fitted.intercept), [float(c) for c in fitted.coefficients]
    classes = [] if top is None else [r.atc_description for r in top.orderBy("rank").collect()]
    return RiskModel(features=names, means=means, scales=scales, coefficients=coefficients,
                     intercept=intercept, top_classes=classes, fitted=fitted)


def fit_strengths(matrix: DataFrame, stats: DataFrame, strengths: Sequence[float]) -> list[RiskModel]:
    """The model of :func:`fit_risk_model` for each inverse regularisation strength, fitted together."""
    names, means, scales = _collect_stats(stats)
    return [RiskModel(names, means, scales, [float(w) for w in found[1:]], float(found[0]))
            for found in logistic.fit_strengths(matrix, strengths)]


def coefficient_table(spark: SparkSession, model: RiskModel) -> DataFrame:
    """(position, feature, coefficient), with the intercept at position -1."""
    rows = [(-1, "intercept", model.intercept)] + [
        (i, n, c) for i, (n, c) in enumerate(zip(model.features, model.coefficients))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def risk_score(model: RiskModel) -> Column:
    """Positive-class probability of a feature row under ``model``."""
    margin = F.lit(model.intercept)
    for x, w in zip(_scaled_inputs(model.features, model.means, model.scales), model.coefficients):
        margin = margin + F.lit(w) * x
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score_drugs(features: DataFrame, model: RiskModel) -> DataFrame:
    """Feature rows with ``risk_score`` added."""
    return features.withColumn("risk_score", risk_score(model))


SCORE_SCHEMA = StructType([
    StructField("din", LongType()), StructField("brand_name", StringType()),
    StructField("atc_description", StringType()), StructField("prior_shortage_count", LongType()),
    StructField("manufacturer_count", DoubleType()), StructField("days_since_last_shortage", DoubleType()),
    StructField("risk_score", DoubleType())])
SCORE_COLUMNS = ["din", "brand_name", "atc_description", "prior_shortage_count",
                 "manufacturer_count", "days_since_last_shortage", "risk_score"]


def risk_scores(features: DataFrame, model: RiskModel, materialize=None) -> DataFrame:
    """The sorted score table: one row per drug with its 1-based risk rank."""
    scored = score_drugs(features, model).select(*SCORE_COLUMNS)
    return global_rank(scored, [F.desc("risk_score"), F.asc("din")], "rank", materialize)


def save_model(model: RiskModel, path: str, spark: SparkSession) -> None:
    """Writes the coefficients, scaling statistics (with input order) and top classes.

    The optimiser's own MLlib model is written beside them for inspection; scoring
    reads only the three tables.
    """
    coefficient_table(spark, model).coalesce(1).write.mode("overwrite").parquet(f"{path}/coefficients")
    stats = spark.createDataFrame(
        [(i, n, m, s) for i, (n, m, s) in enumerate(zip(model.features, model.means, model.scales))],
        "position int, feature string, mean double, scale double")
    stats.coalesce(1).write.mode("overwrite").parquet(f"{path}/scaling")
    top_classes_frame(spark, model).coalesce(1).write.mode("overwrite").parquet(f"{path}/top_classes")
    if model.fitted is not None:
        model.fitted.write().overwrite().save(f"{path}/optimizer_model")


def load_model(spark: SparkSession, path: str) -> RiskModel:
    """Reads a model written by :func:`save_model`; nothing is refitted."""
    names, means, scales = _collect_stats(spark.read.parquet(f"{path}/scaling"))
    rows = spark.read.parquet(f"{path}/coefficients").orderBy("position").collect()  # inputs + 1 rows
    intercept = [r.coefficient for r in rows if r.position == -1][0]
    coefficients = [r.coefficient for r in rows if r.position >= 0]
    top = [r.atc_description for r in spark.read.parquet(f"{path}/top_classes").orderBy("rank").collect()]
    return RiskModel(features=names, means=means, scales=scales, coefficients=coefficients,
                     intercept=intercept, top_classes=top)


def top_classes_frame(spark: SparkSession, model: RiskModel) -> DataFrame:
    """The model's top classes as the (rank, atc_description) frame the features use."""
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(model.top_classes)],
                                 "rank int, atc_description string")


def _scaling_stats_sql() -> str:
    from rxshortage.plans.features import TRAINING_SET_SQL
    numeric = "\nUNION ALL ".join(
        f"SELECT {i} AS position, '{name}' AS feature, avg(coalesce(CAST({name} AS DOUBLE), 0)) AS mean, "
        f"stddev_pop(coalesce(CAST({name} AS DOUBLE), 0)) AS sd FROM t"
        for i, name in enumerate(NUMERIC_FEATURES))
    return f"""WITH t AS ({TRAINING_SET_SQL}),
shares AS (SELECT class_bucket, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM t) AS p FROM t GROUP BY class_bucket),
rows AS ({numeric}
UNION ALL SELECT {len(NUMERIC_FEATURES) - 1} + row_number() OVER (ORDER BY class_bucket),
                 '{CLASS_PREFIX}' || class_bucket, p, sqrt(p * (1 - p)) FROM shares)
SELECT CAST(position AS INTEGER) AS position, feature, mean, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale
FROM rows"""


# Reference SQL (DuckDB) of the scaling statistics, used by the tests.
FEATURE_SCALING_STATS_SQL = _scaling_stats_sql()
