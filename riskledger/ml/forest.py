"""Random forest training and scoring."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get

Forest = RandomForestClassificationModel

FOREST_SEED = 1

# Declaring both classes avoids a scan of the labels, and keeps both even if one is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

_FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2, "all": int}

# Beyond this depth, caching node IDs is cheaper than sending all trees to the tasks at each level.
_SHALLOW_DEPTH = 8


class _LazyForest(Forest):
    """A fitted forest that creates the Python wrappers for its trees lazily.

    PySpark discovers a model's parameters by reading every attribute that is not a plain property,
    and would otherwise wrap all trees after each fit, costing hundreds of JVM calls per tree.
    """

    trees = property(Forest.trees.__get__)


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> Forest:
        return _LazyForest(java_model)


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. ``max_features`` is 'sqrt', 'log2' or 'all'."""

    max_depth: int
    max_features: str
    n_trees: int

    def features_per_split(self, n_features: int) -> int:
        """Return the feature subset size, rounded down. MLlib's equivalent strategies round up."""
        return max(1, int(_FEATURES_PER_SPLIT[self.max_features](n_features)))


# For jobs that skip tuning: close to the best accuracy at a fraction of the cost.
DEFAULT_FOREST_PARAMS = ForestParams(max_depth=7, max_features="sqrt", n_trees=30)
# Trees are grown until their leaves are pure; 30 is the maximum depth that MLlib allows.
UNTUNED_FOREST_PARAMS = ForestParams(max_depth=30, max_features="sqrt", n_trees=100)


def fit_forest(examples: DataFrame, params: ForestParams, n_features: int) -> Forest:
    """Fit a random forest with Gini impurity, bootstrap samples and no class weights."""
    estimator = _LazyForestClassifier(
        labelCol="truth",
        impurity="gini",
        bootstrap=True,
        maxDepth=params.max_depth,
        numTrees=params.n_trees,
        featureSubsetStrategy=str(params.features_per_split(n_features)),
        seed=FOREST_SEED,
        cacheNodeIds=params.max_depth > _SHALLOW_DEPTH,
    )
    # Copy the model to drop the training summary. The summary references the session, which cannot
    # be serialized for tasks once it has observed metrics.
    return estimator.fit(examples.withMetadata("truth", _BINARY_LABEL_METADATA)).copy()


def with_scores(forest: Forest, examples: DataFrame) -> DataFrame:
    """Add ``score`` (the probability of class 1) and ``predicted`` (1 if the score exceeds 0.5)."""
    score = get(vector_to_array(expr("probability")), 1)
    scored_df = forest.transform(examples).withColumn("score", score)
    unused_cols = "rawPrediction, probability, prediction"
    return scored_df.selectExpr(
        f"* EXCEPT ({unused_cols})", "int(score > 0.5) AS predicted"
    )
