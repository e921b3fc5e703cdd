"""As-of lookups on a schedule: an array of value changes sorted by effective date.

Storing each key's schedule on its dimension row turns an as-of join into a plain equi-join. The
facts are then shuffled once and never sorted by time, and a hot key's facts can be split across
partitions.
"""

from __future__ import annotations


def collect_schedule(effective_from: str, value: str, condition: str) -> str:
    """Aggregate rows matching ``condition`` into a sorted array of ``(since, value)`` structs.

    Reduce the input to one row per key and day first, so the number of days bounds the array size.
    """
    entry = f"struct({effective_from} AS since, {value} AS value)"
    return f"sort_array(collect_list({entry}) FILTER (WHERE {condition}))"


def to_searchable_schedule(schedule: str, initial_value: str) -> str:
    """Prepare a schedule for ``value_as_of``. ``initial_value`` applies before the first entry."""
    bits = f"sequence(length(bin(size({schedule}))) - 1, 0, -1)"
    return (
        f"struct({schedule}.since AS since, concat(array({initial_value}), {schedule}.value) AS value,"
        f" transform({bits}, bit -> shiftleft(1, bit)) AS strides)"
    )


def value_as_of(schedule: str, time: str) -> str:
    """Return the latest value at or before ``time``, even if null, using binary search."""
    is_effective = f"get({schedule}.since, passed + stride - 1) <= {time}"
    search_step = f"(passed, stride) -> if({is_effective}, passed + stride, passed)"
    return f"get({schedule}.value, aggregate({schedule}.strides, 0, {search_step}))"
