"""Filters that limit reads of a stream's history to the days a batch can affect.

Late data is always accepted, so history is never dropped. Because it is stored per batch, simple
time range predicates can be pushed down to skip other days' files using Parquet statistics.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions.times import DAY_MS, floor_div

Periods = list[tuple[int, int]]


def get_affected_day_ranges(
    df: DataFrame, first_ms: Column, last_ms: Column
) -> Periods:
    """Return the ranges of consecutive UTC days the rows span, as inclusive epoch ms bounds."""
    day_spans_df = df.select(
        floor_div(first_ms, DAY_MS), floor_div(last_ms, DAY_MS)
    ).distinct()
    merged = []
    for first_day, last_day in sorted(day_spans_df.collect()):
        if merged and first_day <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last_day)
        else:
            merged.append([first_day, last_day])
    return [
        (first_day * DAY_MS, (last_day + 1) * DAY_MS - 1)
        for first_day, last_day in merged
    ]


def matches_any_period(
    periods: Periods, predicate: Callable[[int, int], Column]
) -> Column:
    """Combine ``predicate`` over all periods with OR, in a balanced tree to limit its depth."""
    if len(periods) < 2:
        return predicate(*periods[0]) if periods else F.lit(False)
    mid = len(periods) // 2
    return matches_any_period(periods[:mid], predicate) | matches_any_period(
        periods[mid:], predicate
    )


def timestamp_in_periods(
    column: str, periods: Periods, end_padding_ms: int = 0
) -> Column:
    """Check whether a timestamp is in any period, with each end extended by ``end_padding_ms``."""

    def in_period(first_ms: int, last_ms: int) -> Column:
        start = F.timestamp_millis(F.lit(first_ms))
        end = F.timestamp_millis(F.lit(last_ms + end_padding_ms + 1))
        return (F.col(column) >= start) & (F.col(column) < end)

    return matches_any_period(periods, in_period)
