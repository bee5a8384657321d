"""Class-weighted classifiers on the return features, fitted with Spark ML.

The prepared table holds the key, label, the incumbent score, the 13
median-filled inputs and the split.  Each trainer fits on the training rows
and scores the test rows; ``cross_validate`` refits per fold with that
fold's weights and scaling.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import DECISION_THRESHOLD, KEY, MODEL_INPUTS, N_FOLDS, SEED
from returnrisk.operators.evaluation import decide, roc_auc
from returnrisk.operators.preparation import (
    class_weights,
    positive_class_weight,
    scaling_stats,
    standardize,
    weight_column,
)
from returnrisk.operators.tree_growth import grow_trees
from returnrisk.sources.forest import StoredForest, fraud_probability, stored_forest

FOREST_DEPTH = 30  # the deepest tree Spark ML grows
FOREST_TREES = 100
BOOST_ROUNDS = 100
BOOST_RATE = 0.1
BOOST_DEPTH = 6
LOGISTIC_MAX_ITER = 1000
#: Trees are grown on at most about this many labelled rows, so their size on Spark's driver stays bounded.
TREE_ROWS = 1_000_000
#: Trees are grown and applied in groups of at most about this many nodes, as these pass Spark's driver on their way to scoring tasks.
NODES_AT_ONCE = 1_500_000
#: Nodes that a full-grown tree has for each row outside the commonest label, as measured.
NODES_PER_RARE_ROW = 3

_ASSEMBLED = "_features"


def _assembler(columns: Sequence[str] = MODEL_INPUTS) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol=_ASSEMBLED)


def _classifier_outputs(est):
    return est.setFeaturesCol(_ASSEMBLED).setLabelCol("label").setProbabilityCol("_probability").setRawPredictionCol(
        "_raw"
    ).setPredictionCol("_prediction")


def forest(trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, bins: int = 32, seed: int = SEED):
    """Balanced random forest: each split considers about sqrt(13) features."""
    return _classifier_outputs(
        RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            maxBins=bins,
            featureSubsetStrategy="sqrt",
            seed=seed,
            weightCol="weight",
        )
    )


def boosted(rounds: int = BOOST_ROUNDS, rate: float = BOOST_RATE, depth: int = BOOST_DEPTH, seed: int = SEED):
    """Gradient-boosted trees with logistic loss."""
    return _classifier_outputs(
        GBTClassifier(
            maxIter=rounds, stepSize=rate, maxDepth=depth, seed=seed, lossType="logistic", weightCol="weight"
        )
    )


def logistic(total_weight: float, max_iter: int = LOGISTIC_MAX_ITER):
    """L2 logistic regression minimising sum(w * logloss) + |beta|^2 / 2.

    Spark divides the loss by the total weight, so the penalty is scaled the
    same way; coefficients are penalised on the (already standardised)
    inputs, and the intercept is not penalised.
    """
    return _classifier_outputs(
        LogisticRegression(
            maxIter=max_iter,
            regParam=1.0 / total_weight,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            tol=1e-10,
            weightCol="weight",
        )
    )


def _with_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability``, that of label 1."""
    if not isinstance(model, StoredForest):
        return model.transform(rows).withColumn("probability", vector_to_array("_probability")[1])
    probability = fraud_probability(rows.sparkSession, model.folder)
    return model.inputs[0].transform(rows).withColumn("probability", probability(vector_to_array(_ASSEMBLED)))


def _scored(model: PipelineModel, rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    p = F.col("probability")
    return _with_probability(model, rows).select(*KEY, "label", p, decide(p, threshold).alias("prediction"))


def _laid_out(train: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """The same rows in the same tasks and order, however the table was stored or shuffled before.

    Tree learners draw their samples task by task, so this makes a seed repeatable.
    """
    tasks = max(8, -(-train.count() // rows_per_task))
    return train.repartition(tasks, *KEY).sortWithinPartitions(*KEY, *(c for c in train.columns if c not in KEY))


def fit_logistic(train: DataFrame, columns: Sequence[str] = MODEL_INPUTS):
    """Standardise with training statistics, then fit the weighted model."""
    stats = scaling_stats(train, columns)
    w = class_weights(train)
    weighted = standardize(train, stats).withColumn("weight", weight_column(w))
    total = weighted.agg(F.sum("weight")).first()[0]
    model = Pipeline(stages=[_assembler(columns), logistic(total)]).fit(weighted)
    return model, stats


def train_logistic(prepared: DataFrame, columns: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    train, test = _halves(prepared)
    model, stats = fit_logistic(train, columns)
    return _scored(model, standardize(test, stats))


def bounded_rows(train: DataFrame, most: int = TREE_ROWS) -> DataFrame:
    """All rows when they are at most ``most``; else a repeatable choice by a hash of the key.

    Each label keeps up to an equal part of ``most``, and what rarer labels leave
    goes to the others, so frauds are the last rows to be left out.
    """
    counts = sorted(r[::-1] for r in train.groupBy("label").count().collect())
    left, share = most, {}
    for place, (n, label) in enumerate(counts):
        share[label] = min(1.0, left / (len(counts) - place) / n)
        left -= min(n, left // (len(counts) - place))
    if all(s == 1.0 for s in share.values()):
        return train
    lot = F.pmod(F.xxhash64(F.lit("tree rows"), *KEY), F.lit(1 << 30)) / float(1 << 30)
    return train.where(lot < weight_column(share))


def fit_forest(train: DataFrame, columns: Sequence[str] = MODEL_INPUTS, most_rows: int = TREE_ROWS, **opts) -> PipelineModel:
    train = bounded_rows(train, most_rows)
    settings = forest(**opts)
    nodes = grow_trees(
        _laid_out(train), columns, class_weights(train),
        settings.getNumTrees(), settings.getMaxDepth(), settings.getMaxBins(), settings.getSeed(),
    )
    return stored_forest([_assembler(columns)], settings, len(columns), nodes)


def tree_groups(train: DataFrame, trees: int = FOREST_TREES, most_rows: int = TREE_ROWS) -> list[int]:
    """Sizes of the groups in which to grow a forest, so that Spark's driver can hold each of them."""
    counts = [r["count"] for r in train.groupBy("label").count().collect()]
    rare = min(sum(counts) - max(counts, default=0), most_rows)
    groups = min(trees, -(-trees * NODES_PER_RARE_ROW * rare // NODES_AT_ONCE) or 1)
    return [trees // groups + (k < trees % groups) for k in range(groups)]


def forest_scores(train: DataFrame, rows: DataFrame, columns: Sequence[str] = MODEL_INPUTS, **opts) -> DataFrame:
    """``rows`` scored by a forest of ``train``.

    A forest too large for Spark's driver is grown and applied group by group.
    As every tree has one vote, the groups' probabilities are averaged by size.
    """
    sizes = tree_groups(train, opts.get("trees", FOREST_TREES), opts.get("most_rows", TREE_ROWS))
    if len(sizes) == 1:
        return _scored(fit_forest(train, columns, **opts), rows)
    votes = rows.select(*KEY, "label", *columns, F.lit(0.0).alias("_votes"))
    for k, size in enumerate(sizes):
        model = fit_forest(train, columns, **opts | {"trees": size, "seed": opts.get("seed", SEED) + k})
        added = (F.col("_votes") + size * F.col("probability")).alias("_votes")
        # Stored at once, so that no plan keeps the group's trees.
        votes = _with_probability(model, votes).select(*KEY, "label", *columns, added).checkpoint()
    p = F.col("_votes") / sum(sizes)
    return votes.select(*KEY, "label", p.alias("probability"), decide(p).alias("prediction"))


def train_forest(prepared: DataFrame, columns: Sequence[str] = MODEL_INPUTS, **opts) -> DataFrame:
    train, test = _halves(prepared)
    return forest_scores(train, test, columns, **opts)


def fit_boosted(train: DataFrame, columns: Sequence[str] = MODEL_INPUTS, most_rows: int = TREE_ROWS, **opts) -> PipelineModel:
    train = bounded_rows(train, most_rows)
    _, _, pos_weight = positive_class_weight(train)
    weighted = _laid_out(train).withColumn("weight", weight_column({1: pos_weight or 1.0}))
    return Pipeline(stages=[_assembler(columns), boosted(**opts)]).fit(weighted)


def train_boosted(prepared: DataFrame, columns: Sequence[str] = MODEL_INPUTS, **opts) -> DataFrame:
    train, test = _halves(prepared)
    return _scored(fit_boosted(train, columns, **opts), test)


def _halves(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    return prepared.where(F.col("split") == "train"), prepared.where(F.col("split") == "test")


def baseline_scores(prepared: DataFrame) -> DataFrame:
    """The incumbent score on the test rows, decided at 0.5."""
    test = prepared.where(F.col("split") == "test")
    return test.select(
        *KEY, "label", F.col("model_pred").alias("probability"), decide(F.col("model_pred")).alias("prediction")
    )


def compare(prepared: DataFrame, trainers: dict | None = None) -> DataFrame:
    """Test-row scores of every model in one long table (model, key, label, probability, prediction)."""
    trainers = trainers or {
        "logistic_regression": train_logistic,
        "random_forest": train_forest,
        "boosted_trees": train_boosted,
    }
    parts = [baseline_scores(prepared).withColumn("model", F.lit("baseline"))]
    # The three fits are independent Spark jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=len(trainers)) as pool:
        scored = list(
            pool.map(
                lambda item: item[1](prepared).withColumn("model", F.lit(item[0])).checkpoint(eager=True),
                trainers.items(),
            )
        )
    parts += scored
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validate(
    folded: DataFrame,
    n_folds: int = N_FOLDS,
    columns: Sequence[str] = MODEL_INPUTS,
    forest_opts: dict | None = None,
    boosted_opts: dict | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Per model: the fold AUCs in fold order, their mean and population std.

    ``folded`` holds filled inputs, label and ``fold``.  Each fold is scored
    by models fitted on the other folds, with weights (and, for the
    logistic model, standardisation) computed on those folds only.  The
    fits are independent Spark jobs and run ``parallelism`` at a time.
    """
    spark = folded.sparkSession
    folded = folded.checkpoint(eager=True)

    def logistic_scores(train, held):
        model, stats = fit_logistic(train, columns)
        return _scored(model, standardize(held, stats))

    scorers = {
        "logistic_regression": logistic_scores,
        "random_forest": lambda train, held: forest_scores(train, held, columns, **(forest_opts or {})),
        "boosted_trees": lambda train, held: _scored(fit_boosted(train, columns, **(boosted_opts or {})), held),
    }

    def fold_auc(task):
        name, k = task
        scored = scorers[name](folded.where(F.col("fold") != k), folded.where(F.col("fold") == k))
        # Stored, as the AUC reads the scores several times.
        return roc_auc(scored.checkpoint(), "label", "probability").first()["roc_auc"]

    tasks = [(name, k) for name in scorers for k in range(n_folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        aucs = dict(zip(tasks, pool.map(fold_auc, tasks)))
    rows = []
    for name in scorers:
        per_fold = [aucs[(name, k)] for k in range(n_folds)]
        present = [a for a in per_fold if a is not None]
        mean = sum(present) / len(present) if present else None
        std = (sum((a - mean) ** 2 for a in present) / len(present)) ** 0.5 if present else None
        rows.append((name, per_fold, mean, std))
    return spark.createDataFrame(rows, "model string, fold_auc array<double>, mean_auc double, std_auc double")


def feature_importance(model: PipelineModel, columns: Sequence[str] = MODEL_INPUTS, top_n: int | None = None):
    """(rank, feature, importance) of a tree model, largest first; ties by model order."""
    return ranked_importance(model.stages[-1].featureImportances.toArray().tolist(), columns, top_n)


def ranked_importance(imp: Sequence[float], columns: Sequence[str] = MODEL_INPUTS, top_n: int | None = None):
    """The same for importances in model order."""
    order = sorted(range(len(columns)), key=lambda i: (-imp[i], i))
    rows = [(r + 1, columns[i], float(imp[i])) for r, i in enumerate(order)]
    if top_n is not None:
        rows = rows[:top_n]
    return rows
