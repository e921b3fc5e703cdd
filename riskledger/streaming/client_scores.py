"""Features and risk scores of undetermined clients, refreshed as ledger rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.config import DEFAULT_THRESHOLD
from riskledger.functions.sql import exprs
from riskledger.ml.model import RiskModel, pinned_version
from riskledger.plans import daily
from riskledger.plans.features import build_feature_matrix
from riskledger.plans.populations import filter_scoring_rows
from riskledger.session import materialize
from riskledger.sources.schemas import PREDICTION_COLUMNS, to_ddl
from riskledger.sources.store import IncrementalTables, Table


class ClientScores(IncrementalTables[DataFrame]):
    """Rescores only the clients in each batch of ledger rows, using the saved model.

    A client's window only moves forward, so their state holds the active days in the window plus
    the last one before it. This bounds it to the window length plus one, regardless of event count.
    The folder is pinned to its initial model version; a newer version requires a new folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_folder: str,
        folder: str,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        version = pinned_version(spark, model_folder, folder)
        self._model = RiskModel.load(spark, model_folder, version)
        self._threshold = threshold
        key_columns = {"id_cliente": "bigint"}
        state_columns = {"days": f"array<struct<{to_ddl(daily.ACTIVE_DAY_COLUMNS)}>>"}
        feature_columns = dict.fromkeys(self._model.scoring_window.features, "double")
        score_columns = {**key_columns, **feature_columns, **PREDICTION_COLUMNS}
        tables = {
            "recent_days": Table(
                {**key_columns, **state_columns}, tuple(key_columns), by="id_cliente"
            ),
            "scores": Table(score_columns, tuple(key_columns), by="id_cliente"),
        }
        super().__init__(spark, folder, tables, version, threshold)

    def read(self) -> DataFrame:
        """Return each client's unscaled features, prediction and score."""
        return self.store.read("scores")

    def _changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        window = self._model.scoring_window
        batch_days_df = materialize(daily.active_days(filter_scoring_rows(batch)))
        stored_df = self.store.read_matching("recent_days", batch_days_df)
        merged_df = daily.merge_active_days(
            stored_df.selectExpr("inline(days)"), batch_days_df
        )
        recent_days_df = materialize(daily.recent_days(merged_df, window.window_days))

        state_df = recent_days_df.groupBy("id_cliente").agg(
            *exprs("collect_list(struct(*)) AS days")
        )
        output_columns = ["id_cliente", *window.features]
        scores_df = self._model.predict(
            build_feature_matrix(recent_days_df, window),
            self._threshold,
            output_columns,
        )
        upsert_exprs = ("*", "'replaced' AS action")
        return {
            "recent_days": state_df.selectExpr(*upsert_exprs),
            "scores": scores_df.selectExpr(*upsert_exprs),
        }
