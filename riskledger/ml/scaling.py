"""Feature standardisation and alignment with a model's training schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskledger.functions.numeric import signed_log
from riskledger.functions.sql import exprs, literal, quoted
from riskledger.operators.profiling import unpivot_features

logger = logging.getLogger(__name__)


def compute_feature_statistics(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's position, mean and population standard deviation (1 if constant).

    MLlib's ``StandardScaler`` divides by n - 1 and zeroes a constant feature even in new data.
    """
    is_constant = "min(value) = max(value)"
    statistics = exprs(
        f"if({is_constant}, min(value), avg(value)) AS mean",
        f"if({is_constant}, 1, stddev_pop(value)) AS scale",
    )
    return (
        unpivot_features(matrix, [], features)
        .groupBy("feature", "position")
        .agg(*statistics)
    )


def align_features(
    matrix: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select ``keep`` then ``features``, filling missing features with 0 and dropping extras.

    Missing or extra columns usually indicate a configuration mismatch, so both are logged.
    """
    input_cols = matrix.columns
    missing = [name for name in features if name not in input_cols]
    extra = [name for name in input_cols if name not in features and name not in keep]
    if missing or extra:
        logger.warning(
            "Features added as zero: %s. Features dropped: %s.", missing, extra
        )
    columns = (
        f"0D AS {quoted(name)}" if name in missing else quoted(name)
        for name in features
    )
    return matrix.selectExpr(*keep, *columns)


def assemble_features(matrix: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector assembled from the given columns or expressions."""
    return matrix.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    )


def compress(
    matrix: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Apply a signed log transform to the features."""
    return matrix.selectExpr(
        *keep, *(f"{signed_log(name)} AS {name}" for name in features)
    )


@dataclass(frozen=True)
class Scaler:
    """The ordered feature names of a model, and the statistics learned for them in training."""

    features: list[str]
    means: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, matrix: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit the scaler on ``matrix``. Empty input produces an identity scaler."""
        stats = {
            row.feature: row
            for row in compute_feature_statistics(matrix, features).collect()
        }
        means = [stats[name].mean if stats else 0.0 for name in features]
        scales = [stats[name].scale if stats else 1.0 for name in features]
        return cls(list(features), means, scales)

    @property
    def z_scores(self) -> list[str]:
        return [
            f"({quoted(name)} - {literal(mean)}) / {literal(scale)}"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, matrix: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the standardised features."""
        columns = (
            f"{z} AS {quoted(name)}" for z, name in zip(self.z_scores, self.features)
        )
        return matrix.selectExpr(*keep, *columns)
