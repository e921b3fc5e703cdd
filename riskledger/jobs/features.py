"""Feature storage: an incrementally updated training table and point-in-time snapshots."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from riskledger.config import (
    DEFAULT_RULES,
    SCORING_WINDOW,
    TRAINING_WINDOW,
    FeatureWindow,
    Rules,
)
from riskledger.functions.numeric import fingerprint
from riskledger.functions.sql import exprs
from riskledger.operators.joins import diff_rows, semi_join, lookup
from riskledger.plans import daily
from riskledger.plans.features import (
    build_feature_matrix_with_digest,
    build_source_snapshots,
)
from riskledger.plans.populations import filter_training_rows
from riskledger.session import materialize, create_scratch_dir
from riskledger.sources import filesystem
from riskledger.sources.schemas import LEDGER_COLUMNS
from riskledger.sources.store import IncrementalTables, Table
from riskledger.sources.tables import Sources, write_table

logger = logging.getLogger(__name__)


class FeatureStore(IncrementalTables[DataFrame]):
    """Training feature matrix, refreshed only for the clients in new ledger files.

    Each load contains ledger rows with their file path in ``archivo``. A file is skipped, with a
    warning, only if the same path was already applied with the same rows. Active days from every
    load are stored, so earlier files are never reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        window: FeatureWindow = TRAINING_WINDOW,
    ) -> None:
        feature_columns = dict.fromkeys(window.features, "double")
        columns = {
            "id_cliente": "bigint",
            **feature_columns,
            "estatus_cli": "int",
            "digest": "bigint",
        }
        tables = {
            "files": Table({"archivo": "string", "content": "string"}),
            "days": Table(daily.ACTIVE_DAY_COLUMNS, by="id_cliente"),
            "features": Table(columns, ("id_cliente",), by="id_cliente"),
        }
        super().__init__(spark, store_dir, tables, window)
        self._window = window

    def read(self) -> DataFrame:
        """Return the feature matrix with the latest load's ``action`` for each client."""
        return self.store.read_with_action("features").drop("digest")

    def _changes(self, load: DataFrame) -> dict[str, DataFrame]:
        new_files_df = self._unseen_files(load)
        new_rows_df = semi_join(load, new_files_df, "archivo")
        new_days_df = materialize(daily.active_days(filter_training_rows(new_rows_df)))
        stored_days_df, before_df = (
            self.store.read_matching(name, new_days_df) for name in ("days", "features")
        )
        after_df = build_feature_matrix_with_digest(
            daily.merge_active_days(stored_days_df, new_days_df), self._window
        )
        changes_df = diff_rows(before_df, after_df, "id_cliente")
        return {"files": new_files_df, "days": new_days_df, "features": changes_df}

    def _unseen_files(self, load: DataFrame) -> DataFrame:
        files_df = load.groupBy("archivo").agg(
            *exprs(f"{fingerprint(LEDGER_COLUMNS)} AS content")
        )
        processed_df = self.store.read("files").selectExpr("*", "true AS is_known")
        status_df = write_table(
            lookup(files_df, processed_df, *files_df.columns),
            create_scratch_dir(self.store.spark),
        )
        for file in status_df.filter("is_known").toLocalIterator():
            logger.warning(
                "Skipping %s, which was applied before with the same rows", file.archivo
            )
        return status_df.filter("is_known IS NULL")


def write_snapshots(
    sources: Sources,
    cutoffs: Sequence[date],
    output_dir: str,
    window: FeatureWindow = SCORING_WINDOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write point-in-time features to ``<output_dir>/cutoff=<date>`` and return them.

    Each cut-off's partition is overwritten, even if its new snapshot is empty. Other partitions
    are left unchanged.
    """
    snapshots_df = build_source_snapshots(sources, cutoffs, window, rules)
    observation = Observation()
    writer = snapshots_df.observe(
        observation, *exprs("collect_set(string(cutoff)) AS cutoffs")
    ).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        output_dir, "overwrite", "cutoff"
    )

    paths = {
        str(cutoff): filesystem.join(output_dir, f"cutoff={cutoff}")
        for cutoff in cutoffs
    }
    for empty_cutoff in paths.keys() - set(observation.get["cutoffs"]):
        snapshots_df.drop("cutoff").limit(0).write.parquet(
            paths[empty_cutoff], "overwrite"
        )
    reader = snapshots_df.sparkSession.read.schema(snapshots_df.schema).option(
        "basePath", output_dir
    )
    return reader.parquet(*paths.values()).selectExpr(*snapshots_df.columns)
