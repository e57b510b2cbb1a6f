"""Churn classifiers: baseline, MLlib models, cross-validation, tuning and scoring.

Models train on the slot columns of ``encoding`` behind MLlib's
``VectorAssembler`` and ``StandardScaler`` (zero mean, unit sample deviation,
fitted on each fit's own training rows), so standardisation never sees
validation or test sessions. Fits are distributed MLlib jobs; the driver only
loops over folds and parameter settings, a fixed, small number of fits.
Evaluation reuses the exact metrics of ``metrics`` on the predictions.
"""

from __future__ import annotations

import itertools
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators import metrics

SEED = 42
LABEL = "label"
MODEL_KINDS = ["logistic_regression", "random_forest", "gradient_boosted_trees"]

# The library that finds principal components on Spark's driver fails when two fits use it at once.
ROTATION_LOCK = threading.Lock()

# Tuning grid of the logistic model: 3 x 2 x 3 = 18 settings, in this order.
REG_PARAMS = [0.0, 0.01, 0.1]
ELASTIC_NET_PARAMS = [0.0, 0.5]
MAX_ITERS = [50, 100, 200]

# Sessions (about 0.5 KB each) that one task of a fit holds in memory.
SESSIONS_PER_PART = 500_000


def baseline_metrics(test: DataFrame, label: str = "churn") -> DataFrame:
    """Score the constant never-churns prediction: AUC 0.5 when both classes
    are present (null otherwise) and the support-weighted F1 of predicting 0."""
    counts = test.agg(
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.count_if(F.col(label) == 0).cast("long").alias("tn"),
        F.count_if(F.col(label) == 1).cast("long").alias("fn"),
    ).withColumn("_k", F.lit(1))
    both = (F.col("tn") > 0) & (F.col("fn") > 0)
    scored = counts.withColumn("auc", F.when(both, F.lit(0.5)))
    f1 = metrics.weighted_metrics(scored, ["_k", "auc"])
    return f1.select("auc", "weighted_f1")


@dataclass(frozen=True)
class Setting:
    """One logistic-regression setting of the tuning grid."""

    reg_param: float
    elastic_net_param: float
    max_iter: int


def tuning_grid(
    reg_params: list[float] = REG_PARAMS,
    elastic_net_params: list[float] = ELASTIC_NET_PARAMS,
    max_iters: list[int] = MAX_ITERS,
) -> list[Setting]:
    """All settings, validated before any fit: an elastic-net mix outside
    [0, 1] or a negative penalty would fail midway through tuning."""
    for e in elastic_net_params:
        if not 0.0 <= e <= 1.0:
            raise ValueError(f"elasticNetParam must lie in [0, 1], got {e}")
    for r in reg_params:
        if r < 0:
            raise ValueError(f"regParam must be non-negative, got {r}")
    for m in max_iters:
        if m < 1:
            raise ValueError(f"maxIter must be positive, got {m}")
    return [Setting(r, e, m) for r, e, m in itertools.product(reg_params, elastic_net_params, max_iters)]


def classifier(kind: str, setting: Setting | None = None, seed: int = SEED):
    """An MLlib classifier with the study's settings (MLlib's defaults)."""
    if kind == "logistic_regression":
        s = setting or Setting(0.0, 0.0, 100)
        return LogisticRegression(
            featuresCol="features",
            labelCol=LABEL,
            maxIter=s.max_iter,
            regParam=s.reg_param,
            elasticNetParam=s.elastic_net_param,
            threshold=0.5,
        )
    if kind == "random_forest":
        return RandomForestClassifier(
            featuresCol="features", labelCol=LABEL, numTrees=20, maxDepth=5, maxBins=32, impurity="gini", seed=seed
        )
    if kind == "gradient_boosted_trees":
        return GBTClassifier(
            featuresCol="features", labelCol=LABEL, maxIter=20, maxDepth=5, stepSize=0.1, lossType="logistic", seed=seed
        )
    raise ValueError(f"unknown model kind {kind!r}")


def churn_pipeline(n_slots: int, kind: str, setting: Setting | None = None, seed: int = SEED) -> Pipeline:
    """Assemble the slot columns, standardise them and fit ``kind``."""
    assembler = VectorAssembler(inputCols=[f"slot_{i}" for i in range(n_slots)], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler, classifier(kind, setting, seed)])


def churn_probability(predictions: DataFrame) -> DataFrame:
    """Add ``probability_1``: the class-1 entry of the probability vector."""
    return predictions.withColumn("probability_1", vector_to_array(F.col("probability"))[1])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return churn_probability(model.transform(rows))


def evaluate(predictions: DataFrame, group: str) -> DataFrame:
    """Exact AUC and default-decision weighted F1 per ``group`` value."""
    rows = predictions.select(
        F.col(group).cast("string").alias(group),
        F.col("probability_1").alias("score"),
        F.col(LABEL).cast("int").alias("label"),
    )
    auc = metrics.roc_auc(metrics.score_curve(rows, group), group).select(group, "auc")
    f1 = metrics.weighted_metrics(metrics.default_counts(rows, group=group), [group])
    return auc.join(f1.select(group, "weighted_f1"), group, "outer")


def cross_validate(
    wide: DataFrame,
    n_slots: int,
    kind: str,
    setting: Setting | None = None,
    folds: int = 3,
    seed: int = SEED,
    parallelism: int = 3,
) -> DataFrame:
    """Refit per fold round (fold ``i`` held out) and report AUC and weighted F1
    per round and their mean (``fold_round`` null). The rounds' fits are
    independent distributed jobs and run ``parallelism`` at a time."""

    def round_scores(i: int) -> DataFrame:
        model = churn_pipeline(n_slots, kind, setting, seed).fit(wide.where(F.col("fold") != i))
        return score(model, wide.where(F.col("fold") == i)).select(F.lit(i).alias("fold_round"), "probability_1", LABEL)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rounds = list(pool.map(round_scores, range(folds)))
    scored = rounds[0]
    for more in rounds[1:]:
        scored = scored.unionByName(more)
    per_fold = evaluate(scored, "fold_round").select(
        F.col("fold_round").cast("int").alias("fold_round"), "auc", "weighted_f1"
    )
    mean = per_fold.agg(
        F.lit(None).cast("int").alias("fold_round"), F.avg("auc").alias("auc"), F.avg("weighted_f1").alias("weighted_f1")
    )
    return per_fold.unionByName(mean).withColumn("model", F.lit(kind)).select("model", "fold_round", "auc", "weighted_f1")


def compare_models(wide: DataFrame, n_slots: int, kinds: list[str] = MODEL_KINDS, folds: int = 3) -> DataFrame:
    """Mean and sample deviation of per-fold AUC and weighted F1 per model."""
    runs = None
    for kind in kinds:
        cv = cross_validate(wide, n_slots, kind, folds=folds).where(F.col("fold_round").isNotNull())
        runs = cv if runs is None else runs.unionByName(cv)
    return runs.groupBy("model").agg(
        F.avg("auc").alias("auc_mean"),
        F.stddev_samp("auc").alias("auc_std"),
        F.avg("weighted_f1").alias("weighted_f1_mean"),
        F.stddev_samp("weighted_f1").alias("weighted_f1_std"),
    )


def distinct_fits(grid: list[Setting]) -> list[list[Setting]]:
    """The different fits that ``grid`` asks for: those with one penalty together, by their limit of steps."""
    found: dict[tuple[float, float], list[Setting]] = {}
    for s in sorted(set(map(effective, grid)), key=lambda s: s.max_iter):
        found.setdefault((s.reg_param, s.elastic_net_param), []).append(s)
    return list(found.values())


def effective(s: Setting) -> Setting:
    """Without a penalty its elastic-net mix makes no difference."""
    return s if s.reg_param else Setting(s.reg_param, 0.0, s.max_iter)


def in_large_parts(rows: DataFrame) -> DataFrame:
    """``rows`` in no more parts than the cluster has cores, or than their number calls for.

    Every step of a fit sends a result per part to the driver.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, -(-rows.count() // SESSIONS_PER_PART)))


def grid_search(
    wide: DataFrame, n_slots: int, grid: list[Setting] | None = None, folds: int = 3, parallelism: int = 4
) -> tuple[DataFrame, Setting]:
    """Mean cross-validated AUC of every setting; the highest wins, the
    earliest setting on a tie. Each fold's feature stages are fitted once and
    shared by all settings of that fold, whose fits run ``parallelism`` at a
    time (each fit is itself a distributed job). Settings with the same penalty
    take the same steps, so a fit that ends before its limit of steps also
    gives the model of those with a higher limit."""
    grid = grid if grid is not None else tuning_grid()
    spark = wide.sparkSession
    # Exact area (no binning) from MLlib's distributed sort of the scores.
    auc_of = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=LABEL, numBins=0)
    sums = [0.0] * len(grid)
    counted = [0] * len(grid)
    for i in range(folds):
        train, valid = wide.where(F.col("fold") != i), wide.where(F.col("fold") == i)
        features = Pipeline(stages=churn_pipeline(n_slots, "logistic_regression").getStages()[:2]).fit(train)
        train_f, valid_f = (in_large_parts(features.transform(rows).select("features", LABEL)).persist() for rows in (train, valid))
        both_classes = valid_f.select(LABEL).distinct().count() == 2

        def run(setting: Setting, train_f=train_f, valid_f=valid_f) -> tuple[float, bool]:
            model = classifier("logistic_regression", setting).fit(train_f)
            steps = len(model.summary.objectiveHistory) - 1  # the first value is that before any step
            return auc_of.evaluate(model.transform(valid_f)), steps < setting.max_iter

        aucs: dict[Setting, float] = {}
        fits = distinct_fits(grid) if both_classes else []
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for same, (auc, ended) in zip(fits, pool.map(run, [same[0] for same in fits])):
                aucs.update(dict.fromkeys(same if ended else same[:1], auc))
            more = [s for same in fits for s in same if s not in aucs]
            aucs.update(zip(more, (auc for auc, _ in pool.map(run, more))))
        for j, setting in enumerate(grid):
            if effective(setting) in aucs:
                sums[j] += aucs[effective(setting)]
                counted[j] += 1
        train_f.unpersist()
        valid_f.unpersist()
    means = [s / c if c else None for s, c in zip(sums, counted)]
    best = max(range(len(grid)), key=lambda j: (means[j] is not None, means[j] or 0.0, -j))
    rows = [
        (j, g.reg_param, g.elastic_net_param, g.max_iter, means[j], j == best) for j, g in enumerate(grid)
    ]
    schema = T.StructType(
        [
            T.StructField("setting", T.IntegerType()),
            T.StructField("regParam", T.DoubleType()),
            T.StructField("elasticNetParam", T.DoubleType()),
            T.StructField("maxIter", T.IntegerType()),
            T.StructField("mean_auc", T.DoubleType()),
            T.StructField("chosen", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema), grid[best]


def fit(wide: DataFrame, n_slots: int, kind: str = "logistic_regression", setting: Setting | None = None) -> PipelineModel:
    return churn_pipeline(n_slots, kind, setting).fit(wide)


def coefficients(model: PipelineModel, names: list[str], intercept: bool = True) -> DataFrame:
    """Standardised coefficients of a fitted logistic model, one row per slot
    and, if wanted, the intercept, ranked by absolute value."""
    lr = model.stages[-1]
    values = list(lr.coefficients.toArray())
    rows = [(n, float(v)) for n, v in zip(names, values)] + [("intercept", float(lr.intercept))] * intercept
    return _ranked(spark_of(), rows, "coefficient")


def unregularised_model(train: DataFrame, n_slots: int) -> PipelineModel:
    """The best-fitting logistic model without a penalty.

    The slots depend on each other (indicators of a category add up to one, counts to a
    total), which keeps the optimiser far from the optimum for hundreds of iterations. So the
    model is fitted on their principal components, which do not.
    """
    assembler = VectorAssembler(inputCols=[f"slot_{i}" for i in range(n_slots)], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="slots", withMean=True, withStd=True)
    rotation = PCA(k=n_slots, inputCol="slots", outputCol="components")
    with ROTATION_LOCK:
        rotated = Pipeline(stages=[assembler, scaler, rotation]).fit(train)
    rank = max(1, sum(share > 1e-10 for share in rotated.stages[-1].explainedVariance.toArray().tolist()))
    slicer = VectorSlicer(inputCol="components", outputCol="features", indices=list(range(rank)))
    model = classifier("logistic_regression").setTol(1e-9).fit(slicer.transform(rotated.transform(train)))
    return PipelineModel(stages=[*rotated.stages, slicer, model])


def slot_weights(model: PipelineModel) -> list[float]:
    """The coefficients of ``unregularised_model`` turned back to the standardised slots."""
    _, _, rotation, _, logistic = model.stages
    weights = logistic.coefficients.toArray()
    return (rotation.pc.toArray()[:, : len(weights)] @ weights).tolist()


def unregularised_coefficients(train: DataFrame, names: list[str]) -> DataFrame:
    """`name` and `coefficient` of the best-fitting logistic model without a penalty, for
    standardised slots. A slot that is constant in `train` gets 0."""
    model = unregularised_model(train, len(names))
    rows = [*zip(names, slot_weights(model), strict=True), ("intercept", float(model.stages[-1].intercept))]
    return train.sparkSession.createDataFrame(rows, "name string, coefficient double")


def importances(model: PipelineModel, names: list[str]) -> DataFrame:
    """Feature importances of a fitted tree ensemble, one row per slot."""
    values = list(model.stages[-1].featureImportances.toArray())
    return _ranked(spark_of(), [(n, float(v)) for n, v in zip(names, values)], "importance")


def spark_of() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _ranked(spark: SparkSession, rows: list[tuple[str, float]], value: str) -> DataFrame:
    order = sorted(range(len(rows)), key=lambda i: (-abs(rows[i][1]), rows[i][0]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    data = [(n, v, rank[i]) for i, (n, v) in enumerate(rows)]
    schema = T.StructType(
        [T.StructField("name", T.StringType()), T.StructField(value, T.DoubleType()), T.StructField("rank", T.IntegerType())]
    )
    return spark.createDataFrame(data, schema)
