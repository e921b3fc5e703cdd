"""Alerts for clients whose score crosses the threshold upwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.config import DEFAULT_THRESHOLD
from riskledger.operators.joins import diff_rows, compute_upserts
from riskledger.plans.scores import find_upward_crossings, get_valid_scores
from riskledger.session import materialize
from riskledger.sources.schemas import PAST_SCORES, TABLE_COLUMNS
from riskledger.sources.store import IncrementalTables, Table

_KEY = ("id_cliente", "fecha_corrida")
_SCORE_COLUMNS = TABLE_COLUMNS[PAST_SCORES]
_TABLES = {
    "scores": Table(_SCORE_COLUMNS, _KEY, by="id_cliente"),
    "alerts": Table(
        {**_SCORE_COLUMNS, "previous_probabilidad": "double"}, _KEY, by="id_cliente"
    ),
}


class RiskAlerts(IncrementalTables[DataFrame]):
    """Maintains alerts from raw scores. Late or corrected scores can add, update or delete them."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
    ) -> None:
        super().__init__(spark, folder, _TABLES, threshold)
        self._threshold = threshold

    def read(self) -> DataFrame:
        return self.store.read("alerts")

    def _changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        new_scores_df = materialize(get_valid_scores(batch))
        stored_scores_df, stored_alerts_df = (
            self.store.read_matching(name, new_scores_df) for name in _TABLES
        )
        updated_alerts_df = find_upward_crossings(
            get_valid_scores(stored_scores_df.unionByName(new_scores_df)),
            self._threshold,
        )
        return {
            "scores": compute_upserts(
                stored_scores_df,
                new_scores_df,
                _KEY,
                ["max(probabilidad) AS probabilidad"],
            ),
            "alerts": diff_rows(stored_alerts_df, updated_alerts_df, *_KEY),
        }
