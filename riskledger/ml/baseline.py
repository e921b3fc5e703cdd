"""An interpretable logistic regression baseline for risk scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from riskledger.ml.examples import count_by_class, has_both_classes
from riskledger.ml.scaling import Scaler, assemble_features, compress
from riskledger.session import materialize, create_small_dataframe


def fit_logistic_baseline(
    feature_matrix: DataFrame, features: Sequence[str], penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression and return odds ratios for each feature and the 'intercept'.

    Feature odds ratios are per standard deviation of the log-scaled feature. The coefficients
    minimise the mean log loss plus ``penalty`` times their sum of squares; the intercept is not
    regularised. The result is empty if either class is missing.
    """
    log_scaled = materialize(
        compress(feature_matrix, features, ["estatus_cli AS truth"])
    )
    odds_ratios = []
    if has_both_classes(count_by_class(log_scaled)):
        examples = assemble_features(
            log_scaled, Scaler.fit(log_scaled, features).z_scores
        )
        # MLlib halves the L2 penalty. With tol=0 it converges only when no step reduces the loss.
        estimator = LogisticRegression(
            labelCol="truth",
            regParam=2 * penalty,
            standardization=False,
            tol=0.0,
            maxIter=200,
        )
        model = estimator.fit(examples.select("truth", "features"))
        weights = [
            *zip(features, model.coefficients.toArray()),
            ("intercept", model.intercept),
        ]
        odds_ratios = [(term, math.exp(weight)) for term, weight in weights]
    return create_small_dataframe(
        feature_matrix.sparkSession, odds_ratios, "term string, odds_ratio double"
    )
