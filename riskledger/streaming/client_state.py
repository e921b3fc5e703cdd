"""Track each client's current limit, latest status and label from the change-log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskledger.config import DEFAULT_RULES, MONEY_TYPE, Rules
from riskledger.functions.sql import exprs
from riskledger.operators.joins import compute_upserts
from riskledger.plans.accounts import (
    deduplicate_client_master,
    label_and_reason_exprs,
    filter_rows_since_enrolment,
    status_flag_exprs,
)
from riskledger.plans.facts import change_facts
from riskledger.session import materialize
from riskledger.sources.store import IncrementalTables, Table

# Per-client aggregation state. For each column, the max across batches equals its value over the
# full change log, so late rows are ordered by event date rather than arrival time.
_MAX_AGG_COLUMNS = {
    "leading_limit": f"struct<moved: boolean, fecha: date, limite: {MONEY_TYPE}>",
    "last_row": "struct<fecha: date, seq: bigint, status: string>",
    "was_delinquent": "boolean",
    "was_blocked": "boolean",
    "estatus_actual_distribuidor": "string",
}
_OUTPUT_COLUMNS = {
    "id_cliente": "bigint",
    "n_changes": "bigint",
    "last_change": "date",
    "limite": MONEY_TYPE,
    "latest_status": "string",
    "estatus_cli": "int",
}


class ClientState(IncrementalTables[DataFrame]):
    """Maintains one fixed-size state row for each client in the change log."""

    def __init__(
        self, master: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        table = Table(
            {**_OUTPUT_COLUMNS, **_MAX_AGG_COLUMNS}, ("id_cliente",), by="id_cliente"
        )
        super().__init__(master.sparkSession, folder, {"clients": table}, rules)
        self._clients = materialize(deduplicate_client_master(master, rules))
        self._rules = rules

    def read(self) -> DataFrame:
        return self.store.read("clients").selectExpr(*_OUTPUT_COLUMNS)

    def _changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        agg_exprs = exprs(
            "count(*) AS n_changes",
            "max(struct(is_event AS moved, fecha, amount AS limite)) AS leading_limit",
            "max(struct(fecha, seq, code AS status)) AS last_row",
            *status_flag_exprs(self._rules),
        )
        changes_df = filter_rows_since_enrolment(
            change_facts(batch, self._rules), self._clients
        )
        by_client = changes_df.groupBy("id_cliente", "estatus_actual_distribuidor")
        batch_state_df = materialize(by_client.agg(*agg_exprs))
        stored_df = self.store.read("clients", near=batch_state_df)
        merged_df = compute_upserts(
            stored_df.selectExpr("id_cliente", "n_changes", *_MAX_AGG_COLUMNS),
            batch_state_df,
            ["id_cliente"],
            [
                "sum(n_changes) AS n_changes",
                *(f"max({name}) AS {name}" for name in _MAX_AGG_COLUMNS),
            ],
        )
        clients_df = merged_df.selectExpr(
            "*",
            "last_row.fecha AS last_change",
            "leading_limit.limite AS limite",
            "last_row.status AS latest_status",
            *label_and_reason_exprs(self._rules),
        )
        return {"clients": clients_df}
