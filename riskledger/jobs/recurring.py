"""Recurring job that ingests delivered files and updates the ledger and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.config import DEFAULT_RULES, DEFAULT_THRESHOLD, Rules
from riskledger.errors import SettingError
from riskledger.jobs.ingestion import (
    QUARANTINE_TABLES,
    parse_new_deliveries,
    build_quarantine_changes,
)
from riskledger.jobs.ledger import (
    LEDGER_KEY,
    LEDGER_TABLES,
    compute_ledger_changes,
    read_client_rows,
)
from riskledger.ml.model import RiskModel, pinned_version
from riskledger.operators.joins import diff_rows, anti_join, lookup, union_all
from riskledger.operators.ordering import with_row_index
from riskledger.plans.daily import active_days
from riskledger.plans.features import build_feature_matrix_with_digest
from riskledger.plans.populations import drop_unnamed_events, filter_scoring_rows
from riskledger.session import create_scratch_dir
from riskledger.sources.deliveries import (
    ACCEPTED_CONDITION,
    RECORD_COLUMNS,
    read_delivery_folder,
)
from riskledger.sources.schemas import PREDICTION_COLUMNS, SOURCE_COLUMNS
from riskledger.sources.store import IncrementalTables, Table
from riskledger.sources.tables import COMPACT_PARQUET_OPTIONS, Sources, write_table

_OPENING = "opening"


class ScoredPortfolioStore(IncrementalTables[Sources | DataFrame]):
    """A stored ledger and predictions for its undetermined clients, updated from deliveries.

    The quarantine, ledger and predictions are committed atomically, so an interrupted run never
    loses or duplicates data. Each delivery ID is loaded exactly once. The store is pinned to the
    model version it was opened with.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_folder: str,
        folder: str,
        threshold: float = DEFAULT_THRESHOLD,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        version = pinned_version(spark, model_folder, folder)
        self._model = RiskModel.load(spark, model_folder, version)
        self._features = self._model.scoring_window.features
        self._threshold, self._rules = threshold, rules
        prediction_schema = {
            **PREDICTION_COLUMNS,
            **dict.fromkeys(self._features, "double"),
            "digest": "long",
        }
        tables = {
            **QUARANTINE_TABLES,
            **LEDGER_TABLES,
            "last_seqs": Table({"source": "string", "seq": "bigint"}),
            "predictions": Table(prediction_schema, ("id_cliente",), by="id_cliente"),
        }
        super().__init__(spark, folder, tables, version, threshold, rules)

    def open(self, sources: Sources) -> None:
        """Load and score the initial snapshot before any delivery. Does nothing if already loaded."""
        if self.store.commits.names() and _OPENING not in self.store.commits.tags():
            raise SettingError(
                f"{self.store.folder} has deliveries, and cannot be opened any more"
            )
        self.apply(sources, _OPENING)

    def deliver(self, deliveries: DataFrame) -> DataFrame:
        """Load new deliveries and report how each client's prediction changed.

        ``action`` is 'inserted', 'updated', 'unchanged' or 'withdrawn' (no longer scored).
        """
        before = self.store.read("predictions")
        changed = self.apply(deliveries)["predictions"]
        unchanged = anti_join(before, changed, "id_cliente").selectExpr(
            "*", "'unchanged' AS action", "probabilidad AS previous_probabilidad"
        )
        columns = (
            "action",
            *self._features,
            "previous_probabilidad",
            "prediccion",
            "probabilidad",
        )
        report = unchanged.unionByName(
            changed.replace("deleted", "withdrawn", "action")
        )
        return report.select("id_cliente", *columns)

    def deliver_folder(self, folder: str) -> DataFrame:
        """Run ``deliver`` on the files under ``<folder>/<id_archivo>/<nombre>``."""
        return self.deliver(
            read_delivery_folder(self.store.spark, folder, self.store.read("files"))
        )

    def predictions(self) -> DataFrame:
        return self.store.read("predictions").select(*PREDICTION_COLUMNS)

    def _changes(self, load: Sources | DataFrame) -> dict[str, DataFrame]:
        changes = {}
        if not isinstance(load, Sources):
            parsed = parse_new_deliveries(self.store, load)
            changes, load = build_quarantine_changes(parsed), self._as_source_rows(
                parsed
            )
        changes |= compute_ledger_changes(self.store, load, self._rules)
        last_seqs = union_all(
            df.selectExpr(f"'{name}' AS source", "max(seq) AS seq")
            for name, df in zip(SOURCE_COLUMNS, load)
        )
        predictions = self._rescore(changes["ledger"])
        return changes | {"last_seqs": last_seqs, "predictions": predictions}

    def _as_source_rows(self, parsed: DataFrame) -> Sources:
        """Split accepted records by source table, continuing from each table's last ``seq``."""
        sort_columns = ["id_archivo", "record_no"]
        accepted = parsed.filter(ACCEPTED_CONDITION).select(
            "nombre", *sort_columns, *RECORD_COLUMNS
        )
        indexed = self._stored(with_row_index(accepted, ["nombre"], sort_columns))
        last_seqs = dict(
            self.store.read("last_seqs").groupBy("source").max("seq").collect()
        )
        return Sources(
            *(
                indexed.filter(f"nombre = '{name}.csv'").selectExpr(
                    f"{last_seqs.get(name) or 0}L + place + 1 AS seq", *columns
                )
                for name, columns in SOURCE_COLUMNS.items()
            )
        )

    def _rescore(self, ledger_changes: DataFrame) -> DataFrame:
        """Rescore the clients in ``ledger_changes`` and return the changes to their predictions."""
        clients = self._stored(ledger_changes.select("id_cliente").distinct())
        updated_or_deleted = ledger_changes.filter("action != 'inserted'")
        unchanged = anti_join(
            read_client_rows(self.store, "ledger", clients),
            updated_or_deleted,
            *LEDGER_KEY,
        )
        ledger = unchanged.unionByName(
            ledger_changes.filter("action != 'deleted'").drop("action")
        )
        daily_activity = active_days(filter_scoring_rows(drop_unnamed_events(ledger)))
        feature_matrix = build_feature_matrix_with_digest(
            daily_activity, self._model.scoring_window
        )
        after = self._model.predict(
            feature_matrix, self._threshold, ["id_cliente", *self._features, "digest"]
        )
        before = self.store.read_matching("predictions", clients)
        previous_scores = before.selectExpr(
            "id_cliente", "probabilidad AS previous_probabilidad"
        )
        prediction_changes = diff_rows(before, after, "id_cliente")
        return self._stored(lookup(prediction_changes, previous_scores, "id_cliente"))

    def _stored(self, df: DataFrame) -> DataFrame:
        return write_table(
            df, create_scratch_dir(self.store.spark), COMPACT_PARQUET_OPTIONS
        )
