"""Append vouchers and payments to the ledger as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskledger.config import DEFAULT_RULES, Rules
from riskledger.plans.accounts import build_accounts
from riskledger.plans.facts import filter_events, build_transaction_facts
from riskledger.plans.ledger import POSTED_COLUMNS, post_events
from riskledger.session import materialize
from riskledger.sources.store import IncrementalTables, Table


class TransactionLedger(IncrementalTables[DataFrame]):
    """Posts batches of ``events`` against accounts computed once at initialization."""

    def __init__(
        self,
        master: DataFrame,
        changes: DataFrame,
        folder: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(
            master.sparkSession, folder, {"ledger": Table(POSTED_COLUMNS)}, rules
        )
        self._accounts = materialize(build_accounts(master, changes, rules))
        self._rules = rules

    def events(self, vouchers_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        """Union the voucher and payment streams into a single event stream."""
        return filter_events(
            build_transaction_facts(vouchers_df, payments_df, self._rules)
        )

    def read(self) -> DataFrame:
        return self.store.read("ledger")

    def _changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {"ledger": post_events(batch, self._accounts)}
