"""Gap filling, trailing windows and buckets over sparse daily rows.

The input has at most one row per key and day, so a key's row count is bounded by the number of
days regardless of event volume. Idle days are only generated on demand. Instead, each row gets a
validity span, ``span_from`` to ``span_to``, and the operators clip and split those spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Long spans are exploded in chunks to bound array size regardless of gap length.
_DAYS_PER_CHUNK = 4096


def with_spans(daily_df: DataFrame, key: str, day_col: str) -> DataFrame:
    """Add each row's validity span and its key's ``last_day``.

    A row is valid until the day before the key's next row. The first span extends back to day 0,
    and the last is open-ended: its ``span_to`` is null.
    """
    key_window = f"PARTITION BY {key} ORDER BY {day_col}"
    unbounded_window = (
        f"{key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return daily_df.selectExpr(
        "*",
        f"if({day_col} = min({day_col}) OVER ({unbounded_window}), 0, {day_col}) AS span_from",
        f"lead({day_col}) OVER ({key_window}) - 1 AS span_to",
        f"max({day_col}) OVER ({unbounded_window}) AS last_day",
    )


def clip(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Clip spans to the inclusive day range from ``start`` to ``end`` and drop empty spans."""
    clipped_bounds = {
        "span_from": expr(f"greatest(span_from, {start})"),
        "span_to": expr(f"least(span_to, {end})"),
    }
    return spans.withColumns(clipped_bounds).filter("span_from <= span_to")


def clip_to_trailing_window(spans: DataFrame, end: str, window_days: int) -> DataFrame:
    """Clip spans to the ``window_days`` ending on day ``end``, which is added as ``window_end``.

    Keys whose window would reach day 0 have too little history and are dropped.
    """
    eligible = spans.selectExpr("*", f"{end} AS window_end").filter(
        f"window_end >= {window_days}"
    )
    return clip(eligible, f"window_end - {window_days - 1}", "window_end")


def split_into_buckets(spans: DataFrame, bucket_days: int) -> DataFrame:
    """Split a trailing window's spans into buckets of ``bucket_days``. Bucket 0 is the latest."""
    first, last = (
        f"int((window_end - {bound}) div {bucket_days})"
        for bound in ("span_to", "span_from")
    )
    bucketed_spans = spans.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS bucket"
    )
    bucket_end = f"window_end - bucket * {bucket_days}"
    return clip(bucketed_spans, f"{bucket_end} - {bucket_days - 1}", bucket_end)


def explode_spans_to_days(spans: DataFrame, day_col: str) -> DataFrame:
    """Explode each closed span to one row per day, flagging gap-filled days as ``idle``."""
    chunk_end = f"_piece + least(span_to - _piece, {_DAYS_PER_CHUNK - 1})"
    return (
        spans.withColumnRenamed(day_col, "_own_day")
        .selectExpr(
            "*", f"explode(sequence(span_from, span_to, {_DAYS_PER_CHUNK})) AS _piece"
        )
        .selectExpr("*", f"explode(sequence(_piece, {chunk_end})) AS {day_col}")
        .selectExpr("*", f"{day_col} != _own_day AS idle")
        .drop("_piece", "_own_day")
    )
