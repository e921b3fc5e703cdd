"""Feature matrix: one row per client of bucket sums and mean limits over a trailing window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from riskledger.config import (
    DEFAULT_RULES,
    DELINQUENT,
    EVENT_MEASURES,
    MONEY_SUM_TYPE,
    SCORING_WINDOW,
    TRAINING_WINDOW,
    FeatureWindow,
    Rules,
    feature_name,
)
from riskledger.functions.sql import array_of, exprs
from riskledger.operators import timeseries
from riskledger.operators.joins import union_all
from riskledger.plans.daily import (
    DAY_KEY,
    SOURCE_BYTES_PER_TASK,
    active_days,
    get_latest_window,
    build_source_active_days,
)
from riskledger.plans.populations import filter_scoring_rows, filter_training_rows
from riskledger.session import estimate_num_partitions
from riskledger.sources.tables import Sources

# A snapshot is labelled positive if the client defaults within this many days after the cut-off.
OUTCOME_DAYS = 90

# Aggregate over ``compute_bucket_totals`` output: the maximum daily label in the window.
WINDOW_LABEL = "max(estatus_cli) AS estatus_cli"

# Source bytes times cut-offs per task, sized so snapshot aggregation uses a few hundred megabytes.
SNAPSHOT_BYTES_PER_TASK = 48 << 20

_PER_CLIENT = ("id_cliente",)


def compute_bucket_totals(
    spans: DataFrame, window: FeatureWindow, keys: Sequence[str] = _PER_CLIENT
) -> DataFrame:
    """Compute exact totals per key and trailing-window bucket, including a partial oldest bucket.

    ``limit_days`` is the sum of the bucket's daily limits: each limit times its days in effect.
    """
    is_day_in_span = "dias_desde_ingreso >= span_from AND dias_desde_ingreso <= span_to"
    agg_exprs = exprs(
        *(
            f"coalesce(sum(if({is_day_in_span}, {name}, NULL)), 0) AS {name}"
            for name in EVENT_MEASURES
        ),
        "sum(limite * (span_to - span_from + 1)) AS limit_days",
        "max_by(estatus_cli, span_to) AS newest_label",
        "max(estatus_cli) AS estatus_cli",
    )
    bucketed_spans = timeseries.split_into_buckets(spans, window.bucket_days)
    return bucketed_spans.groupBy(*keys, "bucket").agg(*agg_exprs)


def pivot_buckets(
    buckets: DataFrame,
    window: FeatureWindow,
    *extra_aggs: str,
    keys: Sequence[str] = _PER_CLIENT,
) -> DataFrame:
    """Pivot ``compute_bucket_totals`` output to one row per key: features, then ``extra_aggs``.

    Totals are cast to double only at this step, so features do not depend on row order.
    """
    values = {name: f"double({name})" for name in EVENT_MEASURES} | {
        "limite": _mean_limit_expr(window)
    }
    features = (
        f"max(if(bucket = {k}, {value}, NULL)) AS {feature_name(measure, k)}"
        for measure, value in values.items()
        for k in range(window.n_buckets)
    )
    return buckets.groupBy(*keys).agg(*exprs(*features, *extra_aggs))


def compute_bucket_aggregates(days: DataFrame, window: FeatureWindow) -> DataFrame:
    """Return long-format features: a row per client and full bucket, with its last day's label."""
    buckets = compute_bucket_totals(get_latest_window(days, window), window)
    return buckets.filter(f"bucket < {window.n_buckets}").selectExpr(
        "id_cliente",
        f"bucket * {window.bucket_days} AS dia_ini",
        f"(bucket + 1) * {window.bucket_days} - 1 AS dia_fin",
        *(f"CAST({name} AS {MONEY_SUM_TYPE}) AS {name}" for name in EVENT_MEASURES),
        f"{_mean_limit_expr(window)} AS limite",
        "newest_label AS estatus_cli",
    )


def build_feature_matrix(
    days: DataFrame, window: FeatureWindow = SCORING_WINDOW
) -> DataFrame:
    """Build one labelled feature row from active days for each client with enough history."""
    return pivot_buckets(
        compute_bucket_totals(get_latest_window(days, window), window),
        window,
        WINDOW_LABEL,
    )


def build_feature_matrix_with_digest(
    days: DataFrame, window: FeatureWindow
) -> DataFrame:
    """Build the matrix with a ``digest`` of exact totals to detect changes below double precision."""
    bucket_hash = f"xxhash64(bucket, {', '.join(EVENT_MEASURES)}, limit_days)"
    digest = (
        f"bit_xor({bucket_hash}) FILTER (WHERE bucket < {window.n_buckets}) AS digest"
    )
    return pivot_buckets(
        compute_bucket_totals(get_latest_window(days, window), window),
        window,
        WINDOW_LABEL,
        digest,
    )


def build_training_features(
    ledger: DataFrame, window: FeatureWindow = TRAINING_WINDOW
) -> DataFrame:
    """Build the feature matrix for a ledger's labelled clients."""
    return build_feature_matrix(active_days(filter_training_rows(ledger)), window)


def build_scoring_features(
    ledger: DataFrame, window: FeatureWindow = SCORING_WINDOW
) -> DataFrame:
    """Build the feature matrix for a ledger's clients with an undetermined label."""
    return build_feature_matrix(active_days(filter_scoring_rows(ledger)), window)


def snapshots(
    days: DataFrame,
    cutoffs: Sequence[date],
    window: FeatureWindow = SCORING_WINDOW,
    outcome_days: int = OUTCOME_DAYS,
    n_tasks: int | None = None,
) -> DataFrame:
    """Build point-in-time features per cut-off, flagging defaults within ``outcome_days``.

    ``days`` is the output of ``build_source_active_days``. A client is included at a cut-off if they
    have an event and enough history and have not yet defaulted. Features use no post-cut-off data.

    Each task holds totals for every cut-off and bucket of its clients, many times its input size.
    Spark sizes tasks by input, so the partition count is set explicitly. Input that is already
    partitioned by client into ``n_tasks`` partitions is not shuffled again.
    """
    n_tasks = n_tasks or _snapshot_partition_count(days, cutoffs)
    window_end = f"datediff(cutoff, fecha_ingreso) - {window.blackout_days}"
    as_of_spans = (
        timeseries.with_spans(days.repartition(n_tasks, "id_cliente"), *DAY_KEY)
        .selectExpr("*", f"explode({array_of(sorted(set(cutoffs)))}) AS cutoff")
        .filter(
            f"dias_desde_ingreso <= {window_end} AND (default_date IS NULL OR default_date > cutoff)"
        )
        .selectExpr(
            "*",
            f"if(datediff(default_date, cutoff) <= {outcome_days}, 1, 0) AS defaulted",
        )
    )
    spans = timeseries.clip_to_trailing_window(
        as_of_spans, window_end, window.window_days
    )
    keys = ("cutoff", "id_cliente", "defaulted")
    matrix = pivot_buckets(
        compute_bucket_totals(spans, window, keys), window, keys=keys
    )
    return matrix.selectExpr("* EXCEPT (defaulted)", "defaulted")


def build_source_snapshots(
    sources: Sources,
    cutoffs: Sequence[date],
    window: FeatureWindow = SCORING_WINDOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build ``snapshots`` from the sources, using only days up to the last cut-off.

    The account join and the snapshot aggregation run in the same task, which avoids a shuffle.
    Each task holds data for both steps, so the task count is the sum of their two estimates.
    """
    source_rows = union_all(df.select("id_cliente") for df in sources)
    n_tasks = estimate_num_partitions(
        source_rows, SOURCE_BYTES_PER_TASK
    ) + _snapshot_partition_count(source_rows, cutoffs)
    days = build_source_active_days(sources, rules, max(cutoffs, default=None), n_tasks)
    return snapshots(days, cutoffs, window, n_tasks=n_tasks)


def audit_label_leakage(
    days: DataFrame, window_days: int = SCORING_WINDOW.window_days
) -> DataFrame:
    """Count each delinquent client's window days that fall on or after their default.

    ``days`` is the output of ``build_source_active_days``. ``blackout_needed`` is the blackout that
    would exclude all leaked days. Counts are null if the label is based only on the current status.
    """
    agg_exprs = exprs(
        "max(dias_desde_ingreso) AS last_day",
        "max(datediff(default_date, fecha_ingreso)) AS default_day",
    )
    overlap = "if(default_day > last_day, 0, last_day - default_day + 1)"
    return (
        days.filter(f"estatus_cli = {DELINQUENT}")
        .groupBy("id_cliente")
        .agg(*agg_exprs)
        .filter(f"last_day >= {window_days}")
        .selectExpr(
            "*",
            f"if({overlap} > {window_days}, {window_days}, {overlap}) AS leaked_days",
            f"{overlap} AS blackout_needed",
        )
    )


def _snapshot_partition_count(df: DataFrame, cutoffs: Sequence[date]) -> int:
    return estimate_num_partitions(
        df, SNAPSHOT_BYTES_PER_TASK // max(len(set(cutoffs)), 1)
    )


def _mean_limit_expr(window: FeatureWindow) -> str:
    return f"double(limit_days) / {window.bucket_days}"
