"""Random forest training and scoring."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.models.inputs import model_inputs
from riskloom.models.split import class_weights

# Declare both classes so that fitting also works on a single-class training set.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Above this row count, training time is dominated by traversing every tree per row and level.
_LARGE_SET = 500_000
_ROWS_PER_TASK = 200_000
# Multiples of this give full task waves on 2, 3, 4, 6, 8, 12 or 24 cores.
_TASK_MULTIPLE = 24


class NoTrainingData(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class ForestParams:
    trees: int = 200
    depth: int = 8
    seed: int = 42


def fit(
    split_df: DataFrame, params: ForestParams = ForestParams(), key: str = "user_id"
) -> RandomForestClassificationModel:
    """Fit a forest with balanced class weights on the training split. ``key`` must be unique."""
    class_stats = [row for row in class_weights(split_df).collect() if row.train_count]
    if not class_stats:
        raise NoTrainingData("the training set is empty")
    label = F.col("label")
    weight = F.coalesce(
        *(F.when(label == row.label, row.class_weight) for row in class_stats)
    )
    num_rows = sum(row.train_count for row in class_stats)
    # Bootstrap sampling depends on row position. Deterministic partitioning and ordering keep the
    # forest reproducible across runs and after executor loss.
    train_df = split_df.filter(~F.col("is_test")).repartition(
        _task_count(num_rows), key
    )
    sorted_df = (
        sort_by_feature_locality(train_df, key)
        if num_rows > _LARGE_SET
        else train_df.sortWithinPartitions(key)
    )
    examples = sorted_df.select(
        _input_vector().alias("_inputs"),
        label.cast("double").alias("label", metadata=_BINARY_LABEL),
        weight.alias("weight"),
    )
    classifier = RandomForestClassifier(
        featuresCol="_inputs",
        weightCol="weight",
        probabilityCol="_probabilities",
        rawPredictionCol="",
        predictionCol="",
        numTrees=params.trees,
        maxDepth=params.depth,
        featureSubsetStrategy="sqrt",
        seed=params.seed,
    )
    return classifier.fit(examples)


def with_probability(
    features: DataFrame, model: RandomForestClassificationModel
) -> DataFrame:
    """Add ``fraud_probability`` to a DataFrame that has the eight feature columns."""
    predictions = model.transform(features.withColumn("_inputs", _input_vector()))
    probability = vector_to_array(F.col("_probabilities"))[1]
    return predictions.select(*features.columns, probability.alias("fraud_probability"))


def sort_by_feature_locality(features: DataFrame, key: str) -> DataFrame:
    """Sort each partition by log-scale buckets of the inputs, first coarse and then fine.

    Adjacent rows then follow the same paths through the trees, which improves CPU cache locality.
    Ties are broken by ``key``.
    """
    inputs = [
        value * 30 if "ratio" in name else value
        for name, value in reversed(model_inputs().items())
    ]
    buckets = {
        f"_magnitude_{resolution}_{index}": F.floor(F.log1p(value) * resolution)
        for resolution in (1, 4)
        for index, value in enumerate(inputs)
    }
    return (
        features.withColumns(buckets).sortWithinPartitions(*buckets, key).drop(*buckets)
    )


def _task_count(num_rows: int) -> int:
    """Use few tasks while bounding their size, since each adds one histogram per tree node."""
    if num_rows > _LARGE_SET:
        return _TASK_MULTIPLE * math.ceil(num_rows / (_TASK_MULTIPLE * _ROWS_PER_TASK))
    return min(math.ceil(num_rows / 500), 16)


def _input_vector() -> Column:
    return array_to_vector(F.array(*model_inputs().values()))
