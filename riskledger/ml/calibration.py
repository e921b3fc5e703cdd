"""Calibrate scores to observed delinquency rates with isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession

from riskledger.errors import ModelNotFoundError
from riskledger.functions.schedules import (
    collect_schedule,
    to_searchable_schedule,
    value_as_of,
)
from riskledger.functions.sql import exprs
from riskledger.operators.joins import lookup
from riskledger.session import materialize
from riskledger.sources import filesystem
from riskledger.sources.store import CommitLog

_GRID_CELLS = 1024
_GRID_CELL_EXPR = f"floor(probabilidad * {_GRID_CELLS}) AS _cell"


def fit_calibration(labelled_scores: DataFrame) -> DataFrame:
    """Return case counts and a non-decreasing ``calibrated`` rate for each distinct score.

    Tied scores are first aggregated into a single weighted point. MLlib then pools adjacent
    violators within score ranges in parallel, and merges only the resulting steps.
    """
    count_exprs = exprs("count(*) AS n_cases", "count_if(truth = 1) AS n_delinquent")
    score_counts = materialize(
        labelled_scores.groupBy(*exprs("score AS probabilidad")).agg(*count_exprs)
    )
    observed_rates = score_counts.selectExpr("*", "n_delinquent / n_cases AS observed")
    if score_counts.isEmpty():
        return observed_rates.withColumnRenamed("observed", "calibrated")
    estimator = IsotonicRegression(
        featuresCol="probabilidad",
        labelCol="observed",
        weightCol="n_cases",
        predictionCol="calibrated",
    )
    return estimator.fit(observed_rates).transform(observed_rates).drop("observed")


def calibrate(scores: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``calibrated``, the rate for the highest score in ``mapping`` at or below the row's.

    Scores below the mapping's range get the lowest rate, and an empty mapping yields null. Steps
    are bucketed on a fixed grid, so each score joins to one bucket and searches only its steps.
    """
    steps = mapping.groupBy("calibrated").agg(
        *exprs("min(probabilidad) AS probabilidad")
    )
    steps_by_bucket = steps.groupBy(*exprs(_GRID_CELL_EXPR)).agg(
        *exprs(f"{collect_schedule('probabilidad', 'calibrated', 'true')} AS steps")
    )
    initial_rate_expr = """coalesce(
        max(array_max(steps.value))
            OVER (ORDER BY _cell ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        min(array_min(steps.value)) OVER ()) AS opening"""
    rates_by_bucket = (
        scores.sparkSession.range(_GRID_CELLS + 1)
        .toDF("_cell")
        .join(steps_by_bucket, "_cell", "left")
        .selectExpr("_cell", initial_rate_expr, "coalesce(steps, array()) AS steps")
        .selectExpr("_cell", f"{to_searchable_schedule('steps', 'opening')} AS _rates")
    )
    scores_with_rates = lookup(
        scores.selectExpr("*", _GRID_CELL_EXPR), rates_by_bucket, "_cell"
    )
    return scores_with_rates.selectExpr(
        *scores.columns, f"{value_as_of('_rates', 'probabilidad')} AS calibrated"
    )


def save_calibration(mapping: DataFrame, directory: str) -> None:
    """Save the mapping as a new version in ``directory``, retaining earlier versions."""
    with CommitLog(mapping.sparkSession, directory).begin("calibration") as version:
        mapping.write.parquet(filesystem.join(directory, version))


def load_calibration(spark: SparkSession, directory: str) -> DataFrame:
    """Load the latest committed calibration mapping."""
    versions = CommitLog(spark, directory).names()
    if not versions:
        raise ModelNotFoundError(
            f"There is no calibration in {directory}; fit one first"
        )
    return spark.read.parquet(filesystem.join(directory, versions[-1]))
