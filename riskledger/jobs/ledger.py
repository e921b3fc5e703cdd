"""Ledger jobs: a full CSV export and incremental loads into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskledger.config import DEFAULT_RULES, MONEY_TYPE, Rules
from riskledger.functions.sql import exprs, literal
from riskledger.operators.joins import (
    ROW_COUNT_COLUMN,
    diff_rows,
    lookup,
    salted_lookup,
    union_all,
)
from riskledger.operators.key_filter import build_key_filter
from riskledger.plans.accounts import build_accounts, join_clients
from riskledger.plans.facts import build_all_facts, filter_events
from riskledger.plans.ledger import (
    EVENT_KEY,
    POSTED_COLUMNS,
    build_sorted_ledger,
    join_events_to_accounts,
    post_events,
    with_balance,
)
from riskledger.plans.restatement import (
    IS_STALE,
    count_changes_per_client,
    find_stale_periods,
)
from riskledger.session import (
    bind_to_session,
    create_isolated_session,
    create_scratch_dir,
)
from riskledger.sources.csv_files import read_written_csv, write_csv
from riskledger.sources.schemas import (
    CHANGES,
    MASTER,
    TABLE_COLUMNS,
    get_ledger_columns,
)
from riskledger.sources.store import IncrementalTables, Store, Table, BucketFilter
from riskledger.sources.tables import COMPACT_PARQUET_OPTIONS, Sources, write_table

LEDGER_KEY = ("id_cliente", *EVENT_KEY)

_DATED_EVENT_COLUMNS = {
    "id_cliente": "bigint",
    "fecha": "date",
    "evento": "string",
    "monto": MONEY_TYPE,
}
LEDGER_TABLES = {
    MASTER: Table(TABLE_COLUMNS[MASTER], by="id_cliente"),
    CHANGES: Table(TABLE_COLUMNS[CHANGES], by="id_cliente"),
    "events": Table({**EVENT_KEY, **_DATED_EVENT_COLUMNS}, by="id_cliente", bulky=True),
    "ledger": Table(POSTED_COLUMNS, LEDGER_KEY, by="id_cliente", bulky=True),
}

# Each write task sorts its events, which take 20x their Parquet size in memory.
_BYTES_PER_TASK = 1 << 24


def export_ledger(
    sources: Sources,
    path: str,
    with_label: bool = True,
    with_branch: bool = True,
    rules: Rules = DEFAULT_RULES,
    compressed: bool = False,
) -> DataFrame:
    """Build the ledger, overwrite ``path`` with it as CSV with a header, and read it back.

    Rows are sorted by client and date when the part files are read in numeric order.
    """
    columns = get_ledger_columns(with_label, with_branch)
    write_csv(build_sorted_ledger(sources, columns, rules), path, compressed=compressed)
    return read_written_csv(sources.master.sparkSession, path, columns)


class LedgerStore(IncrementalTables[Sources]):
    """An incremental ledger that accepts new and late-arriving rows and matches a full rebuild.

    Loads are append-only: a repeated ``seq`` must be an exact duplicate, and has no effect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, LEDGER_TABLES, rules)
        self._rules = rules

    def read(self) -> DataFrame:
        """Return the ledger, with the latest load's ``action`` on each row."""
        return self.store.read_with_action("ledger")

    def statements(self, clients: DataFrame) -> DataFrame:
        """Return the events of each ``id_cliente`` in ``clients``, with the running ``balance`` owed.

        The scan skips other clients' rows, so this is fast for a small subset of a large ledger.
        """
        return with_balance(
            read_client_rows(self.store, "ledger", _count_rows_by_client(clients))
        )

    def preview(self, load: Sources) -> DataFrame:
        """Report how and why ``load`` would change each client's ledger rows, without applying it."""
        if self.store.commits.names():
            self._require_same_settings()
        clients = _get_load_clients(load)
        bucket_filter = self.store.vicinity(MASTER, clients)
        accounts, stale_periods = _compare_accounts(
            self.store, load, clients, bucket_filter, self._rules
        )
        events = filter_events(build_all_facts(load, self._rules))
        return count_changes_per_client(
            _restate_events(self.store, events, accounts, stale_periods), stale_periods
        )

    def _changes(self, load: Sources) -> dict[str, DataFrame]:
        return compute_ledger_changes(self.store, load, self._rules)


def compute_ledger_changes(
    store: Store, load: Sources, rules: Rules
) -> dict[str, DataFrame]:
    """Compute the changes that a load makes to each of the store's ``LEDGER_TABLES``.

    Incoming events are shuffled once, for the join to accounts, and that result feeds both the
    events and ledger tables. Only possible duplicates among them are compared with the stored
    ledger. A single per-client row count drives both scan pruning and the salting of skewed clients.
    """
    facts = build_all_facts(load, rules)
    events = filter_events(facts)
    if store.commits.names():
        clients = _get_load_clients(load)
        bucket_filter = store.vicinity(MASTER, clients)
        accounts, stale_periods = _compare_accounts(
            store, load, clients, bucket_filter, rules
        )
        joined_events = _stage_for_write(
            join_events_to_accounts(events, accounts, origin=clients)
        )
        is_new = _is_new(joined_events, store.read("events", bucket_filter))
        possible_duplicates = joined_events.filter(f"NOT {is_new}").select(
            events.columns
        )
        restated = _stage_for_write(
            _restate_events(store, possible_duplicates, accounts, stale_periods)
        )
        ledger_changes = _build_inserts(joined_events.filter(is_new)).unionByName(
            restated
        )
    else:
        accounts = build_accounts(load.master, load.changes, rules)
        joined_events = _stage_for_write(
            join_events_to_accounts(events, accounts, origin=facts)
        )
        ledger_changes = _build_inserts(joined_events)
    events = joined_events.select(events.columns)
    return {
        MASTER: load.master,
        CHANGES: load.changes,
        "events": events,
        "ledger": ledger_changes,
    }


def read_client_rows(
    store: Store,
    table_name: str,
    clients: DataFrame,
    bucket_filter: BucketFilter | None = None,
) -> DataFrame:
    """Read a ledger table's rows for distinct ``clients``, salting the join to handle skew.

    Pass the clients' ``bucket_filter`` if it has already been computed.
    """
    df = store.read(table_name, bucket_filter or clients)
    client_ids = clients.select("id_cliente")
    return salted_lookup(df, client_ids, "id_cliente", spread_by="seq", how="left_semi")


def _is_new(events: DataFrame, stored_events: DataFrame) -> str:
    """Build a SQL predicate that only matches events that are neither stored nor duplicated.

    An event matches if its ``seq`` exceeds every stored or duplicated ``seq`` of its source.
    Duplicates are detected with one bitmap per block of 64 sequence numbers: a block with
    duplicates has fewer set bits than events. In the usual case where all events are new, the
    predicate is a constant, so Spark can skip the scan for non-matching events.
    """
    distinct_count_sql = "bit_count(bit_or(shiftleft(1L, int(seq & 63))))"
    seqs = events.selectExpr("source", "bigint(seq) AS seq")
    block_stats = seqs.groupBy("source", expr("shiftright(seq, 6)")).agg(
        *exprs(
            "min(seq) AS lowest",
            f"if(count(seq) > {distinct_count_sql}, max(seq), NULL) AS known",
        )
    )
    seq_dfs = [
        stored_events.selectExpr("source", "seq AS known"),
        block_stats.selectExpr(
            "source", "known", "lowest", "lowest IS NULL AS lacks_seq"
        ),
    ]
    aggregations = exprs(
        "max(known)", "bool_or(lacks_seq) OR min(lowest) <= max(known) AS in_doubt"
    )
    source_stats = union_all(seq_dfs).groupBy("source").agg(*aggregations).collect()
    if not any(row.in_doubt for row in source_stats):
        return "true"
    watermark_conditions = (
        f"(source != {literal(source)} OR seq > {high_watermark}L)"
        for source, high_watermark, _ in source_stats
        if high_watermark is not None
    )
    return f"({' AND '.join(['seq IS NOT NULL', *watermark_conditions])})"


def _build_inserts(joined_events: DataFrame) -> DataFrame:
    return joined_events.filter("is_posted").selectExpr(
        *POSTED_COLUMNS, "'inserted' AS action"
    )


def _compare_accounts(
    store: Store,
    load: Sources,
    clients: DataFrame,
    bucket_filter: BucketFilter | None,
    rules: Rules,
) -> tuple[DataFrame, DataFrame]:
    """Return the clients' accounts after the load, and the periods that the load makes stale."""
    master, changes = (
        read_client_rows(store, name, clients, bucket_filter)
        for name in (MASTER, CHANGES)
    )
    accounts = _stored(
        build_accounts(
            master.unionByName(load.master.select(master.columns)),
            changes.unionByName(load.changes.select(changes.columns)),
            rules,
        )
    )
    return accounts, _stored(
        find_stale_periods(build_accounts(master, changes, rules), accounts)
    )


def _restate_events(
    store: Store, events: DataFrame, accounts: DataFrame, stale_periods: DataFrame
) -> DataFrame:
    """Post incoming events, repost stale stored events, and return the ledger rows that changed.

    Other clients' rows and unaffected events are filtered out while scanning the stored tables,
    so shuffle volume scales with the size of the change rather than the full history.
    """
    affected_events = _stored(
        _find_stale_events(store, stale_periods).unionByName(events).distinct()
    )
    clients = _count_rows_by_client(affected_events)
    posted = store.read(
        "ledger", near=clients, where=build_key_filter(affected_events, "seq", "bigint")
    )
    before = lookup(
        posted, affected_events.select(*EVENT_KEY), *EVENT_KEY, how="left_semi"
    )
    return diff_rows(
        before, post_events(affected_events, accounts, origin=clients), *LEDGER_KEY
    )


def _find_stale_events(store: Store, stale_periods: DataFrame) -> DataFrame:
    (min_stale_date,) = stale_periods.selectExpr("min(stale_from)").first()
    has_unbounded_start = build_key_filter(
        stale_periods.filter("stale_from IS NULL"), "id_cliente", "bigint"
    )
    events = store.read(
        "events",
        near=stale_periods,
        where=has_unbounded_start | (col("fecha") >= min_stale_date),
    )
    return join_clients(events, stale_periods).filter(IS_STALE).select(events.columns)


def _get_load_clients(load: Sources) -> DataFrame:
    return _count_rows_by_client(union_all(df.select("id_cliente") for df in load))


def _count_rows_by_client(df: DataFrame) -> DataFrame:
    return _stored(
        df.groupBy("id_cliente").agg(*exprs(f"count(*) AS {ROW_COUNT_COLUMN}"))
    )


def _stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so it is computed once and Spark knows if it is small enough to broadcast."""
    return write_table(df, create_scratch_dir(df.sparkSession), COMPACT_PARQUET_OPTIONS)


def _stage_for_write(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and read it back in evenly sized partitions for writing a ``bulky`` table."""
    spark = df.sparkSession
    staging_dir = create_scratch_dir(df.sparkSession)
    write_table(
        df,
        staging_dir,
        {**COMPACT_PARQUET_OPTIONS, "parquet.block.size": _BYTES_PER_TASK // 4},
    )
    read_session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(_BYTES_PER_TASK)}
    )
    return bind_to_session(
        read_session.read.schema(df.schema).parquet(staging_dir), spark
    )
