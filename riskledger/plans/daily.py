"""Daily aggregates and time series for each client.

The base dataset is *active days*: one row per client and day with an event, containing a sum per
event type and the day's limit and label. Grouping by day as well as client mitigates skew: a client
with a third of all events is aggregated across many tasks, and afterwards has no more rows than
any other client who was active every day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from riskledger.config import (
    DEFAULT_RULES,
    EVENT_MEASURES,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    SCORING_WINDOW,
    FeatureWindow,
    Rules,
)
from riskledger.functions.sql import exprs, literal
from riskledger.operators import timeseries
from riskledger.plans.accounts import (
    EFFECTIVE_LIMIT,
    build_accounts,
    filter_days_since_enrolment,
)
from riskledger.plans.facts import build_all_facts, filter_events, sum_by_event
from riskledger.plans.populations import HAS_EVENT_NAME
from riskledger.session import estimate_num_partitions
from riskledger.sources.tables import Sources

# Source file bytes per task, sized so a daily aggregation or sort uses a few hundred megabytes.
SOURCE_BYTES_PER_TASK = 6 << 20

DAY_KEY = ("id_cliente", "dias_desde_ingreso")
ACTIVE_DAY_COLUMNS = {
    "id_cliente": "bigint",
    "dias_desde_ingreso": "int",
    **dict.fromkeys(EVENT_MEASURES, MONEY_SUM_TYPE),
    "limite": MONEY_TYPE,
    "estatus_cli": "int",
}

_DAY_STATE = ["max(limite) AS limite", "max(estatus_cli) AS estatus_cli"]
_SERIES_VALUES = [
    *(f"if(idle, 0, coalesce({name}, 0)) AS {name}" for name in EVENT_MEASURES),
    "limite",
    "estatus_cli",
]


def active_days(ledger: DataFrame) -> DataFrame:
    """Aggregate complete ledger rows to active days, taking each day's maximum limit and label.

    Event types outside ``EVENT_MEASURES`` are not summed but still make a day active. A sum with
    no matching events is null.
    """
    since_enrolment = ledger.filter("dias_desde_ingreso >= 0")
    return sum_by_event(since_enrolment, DAY_KEY, EVENT_MEASURES, *_DAY_STATE)


def merge_active_days(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge active days that were computed from separate parts of a ledger."""
    sums = (f"sum({name}) AS {name}" for name in EVENT_MEASURES)
    return left.unionByName(right).groupBy(*DAY_KEY).agg(*exprs(*sums, *_DAY_STATE))


def build_source_active_days(
    sources: Sources,
    rules: Rules = DEFAULT_RULES,
    end_date: date | None = None,
    n_client_partitions: int | None = None,
) -> DataFrame:
    """Build active days from the sources, with each client's enrolment date and ``default_date``.

    Limit and label depend only on client and date, so events are aggregated first and only the
    daily rows are joined to the accounts.

    In memory, the daily rows take about twenty times the source file size, so the partition count
    scales with the sources. Events are repartitioned before aggregation because a scan task may
    receive an arbitrarily large row group.

    Days after ``end_date`` are excluded, but accounts still use the full change log. The result is
    partitioned by client; set ``n_client_partitions`` if a downstream step needs a specific count.
    """
    events = filter_events(build_all_facts(sources, rules)).filter("monto IS NOT NULL")
    if end_date:
        events = events.filter(f"fecha <= {literal(end_date)}")
    n_partitions = max(
        estimate_num_partitions(df, SOURCE_BYTES_PER_TASK)
        for df in (events, sources.master)
    )
    keys = ("id_cliente", "fecha")
    is_active = f"bool_or({HAS_EVENT_NAME}) AS is_active"
    daily_totals = sum_by_event(
        events.repartition(n_partitions, *keys), keys, EVENT_MEASURES, is_active
    )
    # Accounts inherit the master's partitioning, which determines the join's task count.
    master = sources.master.repartition(
        n_client_partitions or n_partitions, "id_cliente"
    )
    accounts = build_accounts(master, sources.changes, rules)
    active_df = daily_totals.filter("is_active").repartition(
        n_client_partitions or n_partitions, "id_cliente"
    )
    joined_df = filter_days_since_enrolment(active_df, accounts, join="shuffle_hash")
    return joined_df.selectExpr(
        *DAY_KEY,
        *EVENT_MEASURES,
        f"{EFFECTIVE_LIMIT} AS limite",
        "estatus_cli",
        "fecha_ingreso",
        "default_date",
    ).filter("limite IS NOT NULL")


def recent_days(days: DataFrame, n_days: int) -> DataFrame:
    """Return the active days needed to reconstruct each client's last ``n_days``.

    This includes the preceding active day if its limit and label carry forward into the window.
    """
    spans = timeseries.with_spans(days, *DAY_KEY)
    overlapping_spans = spans.filter(
        f"span_to IS NULL OR span_to > last_day - {n_days}"
    )
    return overlapping_spans.selectExpr(*days.columns)


def compute_day_spans(
    days: DataFrame, window: FeatureWindow = SCORING_WINDOW
) -> DataFrame:
    """Return each client's active day range and whether they have enough history for features."""
    return days.groupBy("id_cliente").agg(
        *exprs(
            "min(dias_desde_ingreso) AS first_day",
            "max(dias_desde_ingreso) AS last_day",
            "count(*) AS active_days",
            "max(dias_desde_ingreso) - count(*) + 1 AS idle_days",
            f"max(dias_desde_ingreso) >= {window.window_days + window.blackout_days} AS eligible",
        )
    )


def build_daily_series(days: DataFrame) -> DataFrame:
    """Build a gap-filled daily series from enrolment to each client's last event.

    Idle days have zero sums. Their limit and label are forward-filled from the previous active
    day, or back-filled from the first active day if there is no previous one.
    """
    spans = timeseries.clip(timeseries.with_spans(days, *DAY_KEY), "0", "last_day")
    series = timeseries.explode_spans_to_days(spans, "dias_desde_ingreso")
    return series.selectExpr(*DAY_KEY, *_SERIES_VALUES, "idle")


def get_latest_window(days: DataFrame, window: FeatureWindow) -> DataFrame:
    """Return spans in the window ending ``blackout_days`` before each client's last active day."""
    spans = timeseries.with_spans(days, *DAY_KEY)
    window_end = f"last_day - {window.blackout_days}"
    return timeseries.clip_to_trailing_window(spans, window_end, window.window_days)


def window_days(days: DataFrame, window: FeatureWindow) -> DataFrame:
    """Return the daily series in each client's window, indexed backwards from 0 at its end."""
    series = timeseries.explode_spans_to_days(
        get_latest_window(days, window), "dias_desde_ingreso"
    )
    days_before_end = "window_end - dias_desde_ingreso AS dias_anteriores"
    return series.selectExpr("id_cliente", days_before_end, *_SERIES_VALUES)
