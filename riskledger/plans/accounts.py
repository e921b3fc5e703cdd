"""Client-level account data: enrolment, branch, delinquency label and credit limit schedule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskledger.config import DEFAULT_RULES, DELINQUENT, GOOD, UNDETERMINED, Rules
from riskledger.functions.dates import parse_date
from riskledger.functions.schedules import (
    collect_schedule,
    to_searchable_schedule,
    value_as_of,
)
from riskledger.functions.sql import exprs, literal, is_in
from riskledger.operators.joins import range_partitioned_lookup, salted_lookup
from riskledger.plans.facts import change_facts

# The credit limit as of a row's date. The row must already be joined to its account.
EFFECTIVE_LIMIT = value_as_of("limits", "fecha")

# Source of the effective limit. 1: the latest limit change. 2: the latest log row, if the limit has
# not changed yet. 3: the first log row's old limit, if all log rows are later. 4: the master.
LIMIT_TIER = """CASE WHEN fecha >= first_moved THEN 1 WHEN fecha >= first_logged THEN 2
                     WHEN first_logged IS NOT NULL THEN 3 ELSE 4 END"""

_FIRST_ROW_COLUMNS = ("estatus_actual_distribuidor", "limite_distribuidor", "sucursal")


def deduplicate_client_master(
    master: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate by client, taking enrolment from the last row and other columns from the first.

    A null or invalid value is never filled from another row.
    """
    enrolment_date = parse_date("fecha_ingreso", rules.day_first_dates)
    agg_exprs = exprs(
        f"max_by({enrolment_date}, seq) AS fecha_ingreso",
        *(f"min_by({name}, seq) AS {name}" for name in _FIRST_ROW_COLUMNS),
        "count(*) AS n_rows",
    )
    return master.filter("id_cliente IS NOT NULL").groupBy("id_cliente").agg(*agg_exprs)


def get_enrolments(master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each client's enrolment date and branch."""
    return deduplicate_client_master(master, rules).selectExpr(
        "id_cliente", "fecha_ingreso", "sucursal"
    )


def join_clients(
    facts: DataFrame, clients: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Left-join facts to clients, salting to handle key skew in the facts or their ``origin``."""
    return salted_lookup(facts, clients, "id_cliente", spread_by="seq", origin=origin)


def filter_rows_since_enrolment(
    df: DataFrame,
    clients: DataFrame,
    origin: DataFrame | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Join dated rows to clients, add days since enrolment and drop pre-enrolment rows.

    Rows with an unknown client or no valid date are also dropped. If ``order_by`` is given, the
    result is range-partitioned by client and ``order_by``.
    """
    non_null_df = df.filter("id_cliente IS NOT NULL")
    if order_by:
        return _drop_pre_enrolment_rows(
            range_partitioned_lookup(non_null_df, clients, "id_cliente", order_by)
        )
    return _drop_pre_enrolment_rows(join_clients(non_null_df, clients, origin))


def filter_days_since_enrolment(
    daily_df: DataFrame, clients: DataFrame, join: str = "merge"
) -> DataFrame:
    """Like ``filter_rows_since_enrolment``, for input aggregated to one row per client and date.

    The aggregation has removed client skew, and downstream steps are keyed by client. A sort-merge
    join shares its single shuffle with those steps and with the aggregation that built ``clients``.
    So does ``join="shuffle_hash"``, which avoids the sort but requires a bounded number of clients
    per task.
    """
    non_null_df = daily_df.filter("id_cliente IS NOT NULL")
    return _drop_pre_enrolment_rows(
        non_null_df.join(clients.hint(join), "id_cliente", "left")
    )


def aggregate_daily_changes(
    changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the change log to one row per client and date.

    The daily limit is the maximum new limit among the rows that changed it, or among all of the
    day's rows if none did. ``moved`` flags days with a limit change.
    """
    agg_exprs = exprs(
        "bool_or(is_event) AS moved",
        "if(bool_or(is_event), max(if(is_event, amount, NULL)), max(amount)) AS limite",
        "min(seq) AS first_seq",
        "min_by(old_limit, seq) AS old_limit",
        *status_flag_exprs(rules),
    )
    return change_facts(changes, rules).groupBy("id_cliente", "fecha").agg(*agg_exprs)


def status_flag_exprs(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return aggregate expressions that flag any delinquent or blocked status in change facts."""
    return [
        f"bool_or({is_in('code', rules.delinquent_statuses)}) AS was_delinquent",
        f"bool_or(code = {literal(rules.blocked_status)}) AS was_blocked",
    ]


def label_and_reason_exprs(rules: Rules = DEFAULT_RULES) -> tuple[str, str]:
    """Return label and reason expressions based on the master status and ``status_flag_exprs``."""
    is_delinquent = is_in("estatus_actual_distribuidor", rules.delinquent_statuses)
    is_active = f"estatus_actual_distribuidor = {literal(rules.active_status)}"
    is_clean = f"{is_active} AND was_blocked IS NOT TRUE"
    return (
        f"""CASE WHEN {is_delinquent} OR was_delinquent THEN {DELINQUENT} WHEN {is_clean} THEN {GOOD}
                 ELSE {UNDETERMINED} END AS estatus_cli""",
        f"""CASE WHEN {is_delinquent} THEN 'current' WHEN was_delinquent THEN 'history'
                 WHEN {is_clean} THEN 'clean' ELSE 'undetermined' END AS reason""",
    )


def build_accounts(
    master: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one account row per client from the master and the change log.

    Changes dated before enrolment are ignored. ``default_date`` is the first logged transition
    to a delinquent status. Rows that only restate the limit apply until the first actual limit
    change. The last three columns are used by ``EFFECTIVE_LIMIT`` and ``LIMIT_TIER``.
    """
    daily_changes = aggregate_daily_changes(changes, rules).withColumnRenamed(
        "id_cliente", "changed"
    )
    agg_exprs = exprs(
        *(
            f"any_value({name}) AS {name}"
            for name in ("fecha_ingreso", *_FIRST_ROW_COLUMNS)
        ),
        "bool_or(was_delinquent IS TRUE) AS was_delinquent",
        "bool_or(was_blocked IS TRUE) AS was_blocked",
        "min(if(was_delinquent, fecha, NULL)) AS default_date",
        "min(fecha) AS first_logged",
        "min(if(moved, fecha, NULL)) AS first_moved",
        "min_by(old_limit, first_seq) AS old_limit",
        f"{collect_schedule('fecha', 'limite', 'moved')} AS moves",
        f"{collect_schedule('fecha', 'limite', 'NOT moved')} AS restatements",
    )
    initial_restatements = (
        "filter(restatements, step -> first_moved IS NULL OR step.since < first_moved)"
    )
    initial_limit = "if(first_logged IS NULL, limite_distribuidor, old_limit)"
    return (
        deduplicate_client_master(master, rules)
        .join(
            daily_changes,
            expr("id_cliente = changed AND fecha >= fecha_ingreso"),
            "left",
        )
        .groupBy("id_cliente")
        .agg(*agg_exprs)
        .selectExpr("*", f"concat({initial_restatements}, moves) AS steps")
        .selectExpr(
            "id_cliente",
            "fecha_ingreso",
            "sucursal",
            *label_and_reason_exprs(rules),
            "was_delinquent",
            "was_blocked",
            "default_date",
            "first_logged",
            "first_moved",
            f"{to_searchable_schedule('steps', initial_limit)} AS limits",
        )
    )


def _drop_pre_enrolment_rows(joined_df: DataFrame) -> DataFrame:
    """Add days since enrolment and drop rows where it is negative, treating null as -1.

    Without the coalesce, Spark would push inferred null checks below the join, parsing every date
    twice, and could then choose to broadcast the facts.
    """
    day_offset = "coalesce(datediff(fecha, fecha_ingreso), -1) AS dias_desde_ingreso"
    return joined_df.selectExpr("*", day_offset).filter("dias_desde_ingreso >= 0")
