"""Read and write published predictions as CSV with a header."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskledger.session import materialize
from riskledger.sources.csv_files import read_written_csv, write_csv
from riskledger.sources.schemas import PREDICTION_COLUMNS

logger = logging.getLogger(__name__)


def write_predictions(predictions_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the predictions at ``path`` and return exactly the rows written.

    If ``fecha_corrida`` is present, the output is partitioned by it and only the matching
    partitions are overwritten. Empty input logs a warning and leaves existing files untouched.
    """
    output_df = materialize(predictions_df)
    if output_df.isEmpty():
        logger.warning("There are no predictions; nothing is written to %s", path)
    else:
        write_csv(
            output_df,
            path,
            "fecha_corrida" if "fecha_corrida" in output_df.columns else None,
        )
    return output_df


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read published predictions, including ``fecha_corrida`` if they are partitioned by run."""
    return read_written_csv(spark, path, PREDICTION_COLUMNS)
