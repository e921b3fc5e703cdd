"""Maintain a table of the latest risk score for each client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.config import DEFAULT_THRESHOLD
from riskledger.functions.numeric import fingerprint, meets_threshold
from riskledger.functions.sql import exprs, literal
from riskledger.operators.joins import compute_upserts
from riskledger.plans.scores import IS_VALID_SCORE
from riskledger.sources.store import IncrementalTables, Table

_COLUMNS = {
    "id_cliente": "bigint",
    "fecha_corrida": "date",
    "prediccion": "int",
    "probabilidad": "double",
    "first_flagged": "date",
}


class LatestScoreStore(IncrementalTables[DataFrame]):
    """Each client's latest score and the date of the first run that flagged them.

    Each load contains raw scores. Valid scores are upserted using max and min aggregates, so
    out-of-order or replayed runs cannot overwrite a newer score.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, threshold: float = DEFAULT_THRESHOLD
    ) -> None:
        table = Table(_COLUMNS, ("id_cliente",), by="id_cliente")
        super().__init__(spark, store_dir, {"scores": table}, threshold)
        self._flagged = meets_threshold("probabilidad", threshold)

    def read(self) -> DataFrame:
        return self.store.read("scores")

    def apply_runs(self, scores_df: DataFrame) -> None:
        """Commit each scoring run separately, so completed runs survive an interruption.

        A run is skipped if it was already applied with the same scores, and reapplied if it now
        includes late-arriving or corrected scores.
        """
        checksum_exprs = exprs(fingerprint(["id_cliente", "probabilidad"]))
        runs_df = scores_df.groupBy("fecha_corrida").agg(*checksum_exprs)
        for run_date, checksum in sorted(runs_df.collect()):
            self.apply(
                scores_df.filter(f"fecha_corrida = {literal(run_date)}"),
                f"{run_date}_{checksum}",
            )

    def _changes(self, load: DataFrame) -> dict[str, DataFrame]:
        score = "struct(fecha_corrida, probabilidad) AS score"
        first_flagged = f"if({self._flagged}, fecha_corrida, NULL) AS first_flagged"
        upserts_df = compute_upserts(
            self.store.read("scores", near=load).selectExpr(
                "id_cliente", score, "first_flagged"
            ),
            load.filter(IS_VALID_SCORE).selectExpr("id_cliente", score, first_flagged),
            ["id_cliente"],
            ["max(score) AS score", "min(first_flagged) AS first_flagged"],
        )
        prediction = f"int({self._flagged}) AS prediccion"
        return {
            "scores": upserts_df.selectExpr("*", "score.*").selectExpr("*", prediction)
        }
