"""Running daily totals of payments and bonuses per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskledger.config import DEFAULT_RULES, MONEY_SUM_TYPE, Rules
from riskledger.functions.numeric import sum_money
from riskledger.functions.sql import exprs
from riskledger.operators.joins import compute_upserts
from riskledger.plans.accounts import get_enrolments, filter_rows_since_enrolment
from riskledger.plans.facts import payment_facts
from riskledger.session import materialize
from riskledger.sources.store import IncrementalTables, Table

_KEY_COLUMNS = {"sucursal": "string", "fecha": "date", "evento": "string"}
_TOTALS_TABLE = Table(
    {**_KEY_COLUMNS, "n_rows": "bigint", "total": MONEY_SUM_TYPE},
    tuple(_KEY_COLUMNS),
    by="fecha",
)


class BranchDailyTotals(IncrementalTables[DataFrame]):
    """Aggregates payment rows. A late row updates the total for its event date, however old."""

    def __init__(
        self, master: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(master.sparkSession, folder, {"totals": _TOTALS_TABLE}, rules)
        self._clients = materialize(get_enrolments(master, rules))
        self._rules = rules

    def read(self) -> DataFrame:
        return self.store.read("totals")

    def _changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        batch_totals_df = materialize(
            filter_rows_since_enrolment(
                payment_facts(batch, self._rules), self._clients
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(*exprs("count(*) AS n_rows", f"{sum_money('monto')} AS total"))
        )
        sum_exprs = ["sum(n_rows) AS n_rows", "sum(total) AS total"]
        stored_df = self.store.read("totals", near=batch_totals_df)
        return {
            "totals": compute_upserts(
                stored_df, batch_totals_df, _TOTALS_TABLE.key, sum_exprs
            )
        }
