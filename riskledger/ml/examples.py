"""Labelled examples in the input format expected by the estimators.

Each example has ``id_cliente``, the class label ``truth`` and a ``features`` vector.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskledger.config import DELINQUENT, GOOD, TRAINING_WINDOW, FeatureWindow
from riskledger.errors import TrainingError
from riskledger.ml.scaling import Scaler, assemble_features
from riskledger.operators.sampling import assign_stratified_folds, train_test_split
from riskledger.plans.features import build_training_features
from riskledger.session import materialize

_ROWS_IN_FIRST_PARTITION = 5_000
_MAX_ROWS_PER_PARTITION = 1_000_000


def count_by_class(examples: DataFrame) -> Counter[int]:
    return Counter(dict(examples.groupBy("truth").count().collect()))


def has_both_classes(class_counts: Counter[int]) -> bool:
    return class_counts[GOOD] > 0 and class_counts[DELINQUENT] > 0


def repartition_deterministically(
    examples: DataFrame, n_rows: int, keys: Sequence[str] = ("id_cliente",)
) -> DataFrame:
    """Materialize the examples with a partitioning and sort order that depend only on the data.

    MLlib seeds its sampling per partition, so this is required for a seed to give the same model
    on every cluster. Each pass also merges statistics from every partition; scaling the partition
    count with the square root of the row count balances merge cost against scan cost.
    """
    balanced_partitions = math.sqrt(n_rows / _ROWS_IN_FIRST_PARTITION)
    n_partitions = math.ceil(
        max(1, balanced_partitions, n_rows / _MAX_ROWS_PER_PARTITION)
    )
    return materialize(
        examples.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    )


def prepare_forest_inputs(matrix: DataFrame, scaler: Scaler) -> DataFrame:
    """Add the standardised ``features`` in single precision.

    The low-order bits of a mean depend on partition merge order. Dropping them keeps a value that
    lies exactly on a split threshold on the same side in every run.
    """
    return assemble_features(matrix, [f"float({z})" for z in scaler.z_scores])


@dataclass(frozen=True)
class TrainingSet:
    """A ledger's labelled clients, with standardised features and a train/test ``split``."""

    examples: DataFrame
    scaler: Scaler
    window: FeatureWindow
    train_sizes: Counter[int]

    @classmethod
    def from_ledger(
        cls, ledger: DataFrame, window: FeatureWindow = TRAINING_WINDOW
    ) -> TrainingSet:
        return cls.from_matrix(build_training_features(ledger, window), window)

    @classmethod
    def from_matrix(cls, matrix: DataFrame, window: FeatureWindow) -> TrainingSet:
        """Standardise a feature matrix and split it into train and test sets.

        The scaler is fitted on both sets; it uses no labels and does not affect tree splits.
        """
        labelled_df = materialize(matrix.withColumnRenamed("estatus_cli", "truth"))
        scaler = Scaler.fit(labelled_df, window.features)
        vectors = prepare_forest_inputs(labelled_df, scaler).selectExpr(
            "id_cliente", "truth", "features"
        )
        examples = train_test_split(vectors, "id_cliente")
        return cls(
            examples, scaler, window, count_by_class(examples.filter("split = 'train'"))
        )

    @property
    def n_features(self) -> int:
        return len(self.scaler.features)

    @property
    def test(self) -> DataFrame:
        return self.examples.filter("split = 'test'")

    def train(self, n_folds: int | None = None) -> DataFrame:
        """Return the training split, ready for fitting, with an optional stratified ``fold``."""
        train_df = self.examples.filter("split = 'train'").drop("split")
        if n_folds:
            train_df = assign_stratified_folds(train_df, "id_cliente", "truth", n_folds)
        return repartition_deterministically(train_df, self.train_sizes.total())

    def require_both_classes(self) -> None:
        if not has_both_classes(self.train_sizes):
            raise TrainingError(
                f"Training needs clients of both classes, but has {self.train_sizes[GOOD]} good"
                f" and {self.train_sizes[DELINQUENT]} delinquent ones"
            )
