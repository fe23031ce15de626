"""Boosted-tree demand model: one squared-error GBT for all zones.

The model is an MLlib ``PipelineModel`` (``VectorAssembler`` then ``GBTRegressor``), so
training is distributed over the cluster's cores and scoring is a plain
``transform`` inside the query plan, on a batch or a stream.

Learning rate: MLlib's squared-error boosting fits each tree to the negative gradient,
which is *twice* the residual, while the learning rate in the usual formulation scales
the residual itself. ``stepSize = learning_rate / 2`` gives each tree the same
contribution as that formulation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "target"
PREDICTION = "prediction"


def demand_model(features: tuple[str, ...], trees: int, depth: int, learning_rate: float, seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="_features",
        labelCol=LABEL,
        predictionCol=PREDICTION,
        lossType="squared",
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate / 2.0,
        maxBins=256,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        checkpointInterval=10,
        seed=seed,
    )
    return Pipeline(stages=[assembler, gbt])


#: Rows that make a training task of their own worthwhile, and tasks for each core at most.
TASK_ROWS, CORE_TASKS = 40_000, 2


def in_training_tasks(train: DataFrame, rows: int, tasks: int | None = None) -> DataFrame:
    """The training rows, of which there are ``rows``, dealt evenly over the tasks that fit a model.

    Boosting runs several jobs for each tree, and every task of each reports to the Spark driver. So by default
    the number of tasks grows with the rows only until all cores are busy."""
    most = CORE_TASKS * train.sparkSession.sparkContext.defaultParallelism
    return train.repartition(tasks or max(1, min(rows // TASK_ROWS, most)), *train.columns)


def fit(train: DataFrame, features: tuple[str, ...], trees: int, depth: int, learning_rate: float) -> PipelineModel:
    """Fit on the given (training) rows only."""
    return demand_model(features, trees, depth, learning_rate).fit(train)


def predict(model: PipelineModel, rows: DataFrame, out_col: str = PREDICTION) -> DataFrame:
    """Raw model output (no rounding or clipping; may be negative) as ``out_col``."""
    scored = model.transform(rows).drop("_features")
    if out_col != PREDICTION:
        scored = scored.withColumnRenamed(PREDICTION, out_col)
    return scored


def with_features_cast(rows: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Feature columns as doubles, the type the model was trained on."""
    return rows.select(*[F.col(c).cast("double").alias(c) if c in features else F.col(c) for c in rows.columns])
