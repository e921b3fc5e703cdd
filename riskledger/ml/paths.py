"""Feature contributions from the decision paths of a fitted forest.

MLlib exposes only the leaf that a row reaches. Attributing the score to features requires the
intermediate nodes, so this module traverses the trees for batches of rows.
"""

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pandas_udf

from riskledger.errors import SettingError
from riskledger.ml.forest import Forest
from riskledger.session import create_scratch_dir
from riskledger.sources import filesystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Nodes are broadcast at 28 bytes each. The grid's largest forest uses at most 10% of this limit.
MAX_NODES = 4_100_000


class TreeArrays(NamedTuple):
    """A forest's nodes as arrays. Leaves point to themselves; ``score`` is the class 1 fraction."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    score: np.ndarray

    def start(self, rows: np.ndarray) -> np.ndarray:
        """Return the root node indices for each row, with shape (n_rows, n_trees)."""
        return np.tile(self.roots, (len(rows), 1))

    def step(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        values = np.take_along_axis(rows, self.feature[nodes], axis=1)
        return np.where(
            values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
        )

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Sum score changes by split feature along each row's paths, averaged over the trees."""
        totals = np.zeros_like(rows)
        row_indices = np.arange(len(rows))[:, None]
        nodes = self.start(rows)
        while not np.array_equal(children := self.step(rows, nodes), nodes):
            score_delta = self.score[children] - self.score[nodes]
            np.add.at(totals, (row_indices, self.feature[nodes]), score_delta)
            nodes = children
        return totals / len(self.roots)


def read_trees(spark: SparkSession, forest: Forest) -> TreeArrays:
    """Save the forest and read back its nodes, which MLlib exposes only in the saved model."""
    if forest.totalNumNodes > MAX_NODES:
        raise SettingError(
            f"A forest of over {MAX_NODES} nodes is too large to explain"
        )
    model_dir = filesystem.join(create_scratch_dir(spark), "forest")
    forest.save(model_dir)
    nodes_df = spark.read.parquet(filesystem.join(model_dir, "data")).selectExpr(
        "treeID", "nodeData.*"
    )
    table = nodes_df.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "if(leftChild < 0, 0, leftChild - id) AS to_left",
        "if(rightChild < 0, 0, rightChild - id) AS to_right",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5) AS score",
    ).toArrow()
    sorted_table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    nodes = {name: sorted_table[name].to_numpy() for name in sorted_table.column_names}
    node_indices = np.arange(len(sorted_table), dtype=np.int32)
    return TreeArrays(
        roots=node_indices[nodes["id"] == 0],
        feature=nodes["feature"],
        threshold=nodes["threshold"],
        left=node_indices + nodes["to_left"],
        right=node_indices + nodes["to_right"],
        score=nodes["score"],
    )


def with_contributions(trees: TreeArrays, examples: DataFrame) -> DataFrame:
    """Add per-feature ``contributions``, which sum to the score minus the mean root score."""
    broadcast_trees = examples.sparkSession.sparkContext.broadcast(tuple(trees))

    @pandas_udf("array<double>")
    def contributions_udf(features: pd.Series) -> pd.Series:
        return pd.Series(
            list(TreeArrays(*broadcast_trees.value).contributions(np.stack(features)))
        )

    return examples.withColumn(
        "contributions", contributions_udf(vector_to_array(expr("features")))
    )
