"""Plan and fetch backfills of historical feed data."""

import math
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismolake import schemas
from seismolake.analytics.feed_audit import find_gaps
from seismolake.functions.times import DAY_MS, HOUR_MS, HOUR_US, floor_div, iso_seconds
from seismolake.operators.columns import computed_once
from seismolake.operators.events import get_current_events
from seismolake.session import materialize
from seismolake.sources.feed_service import FeedService
from seismolake.sources.tables import read_or_empty

ARCHIVE_SCHEMA = f"{schemas.FEED_RESPONSES}, attempts INT, fetched BOOLEAN"

# Hook that adds transport-specific columns to planned polls. It may also filter out polls.
Prepare = Callable[[DataFrame], DataFrame]

_WINDOWS_PER_BLOCK = 4096
_SPLIT_LEVELS_PER_PASS = 9


def plan_requests(feeds: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split each feed's range into windows of ``window_hours``, each with a request ``url``.

    Windows are absolute and half-open, so a backfill requests the same data whenever it runs.
    """
    start = F.col("start_us")
    end = F.col("end_us")
    step = F.col("step_us")
    ranges = feeds.select(
        "feed_id",
        "api_url",
        *passthrough_cols,
        F.unix_micros("range_start").alias("start_us"),
        F.unix_micros("range_end").alias("end_us"),
        (F.coalesce("window_hours", F.lit(1)) * HOUR_US).alias("step_us"),
    ).where((step > 0) & (end > start))

    # Split long ranges into blocks and rebalance them across tasks before exploding into windows.
    block_size = step * F.least(
        floor_div(end - start, step) + 1, F.lit(_WINDOWS_PER_BLOCK)
    )
    blocks = ranges.withColumn(
        "block_us", F.explode(F.sequence(start, end - 1, block_size))
    )
    starts = F.sequence(
        "block_us", F.least(F.col("block_us") + block_size, end) - 1, step
    )
    windows = blocks.hint("rebalance").withColumn("at_us", F.explode(starts))

    window_start = F.timestamp_micros("at_us")
    window_end = F.timestamp_micros(F.least(F.col("at_us") + step, end))
    return windows.select(
        "feed_id",
        window_start.alias("window_start"),
        window_end.alias("window_end"),
        _request_url(window_start, window_end).alias("url"),
        *passthrough_cols,
    )


def floor_to_feed_hour(timestamp_us: Column) -> Column:
    """Round a timestamp down to a whole number of hours from the feed's ``range_start``."""
    offset_us = F.pmod(timestamp_us - F.unix_micros("range_start"), F.lit(HOUR_US))
    return F.timestamp_micros(timestamp_us - offset_us)


def _request_url(start: Column, end: Column) -> Column:
    return F.concat(
        "api_url",
        F.lit("/query?format=geojson&starttime="),
        iso_seconds(start),
        F.lit("&endtime="),
        iso_seconds(end),
    )


def with_poll_ids(requests: DataFrame) -> DataFrame:
    """Add a deterministic ``poll_id`` by hashing each request's feed and window."""
    poll_id = F.xxhash64("feed_id", "window_start", "window_end")
    return requests.select(poll_id.alias("poll_id"), "*")


def filter_lookback_window(
    records: DataFrame, as_of: datetime, hours: int = 1
) -> DataFrame:
    """Return the reports with an event time in the ``hours`` before a poll at ``as_of``."""
    end_ms = round(as_of.timestamp() * 1000)
    time = F.col("properties.time")
    return records.where((time >= end_ms - hours * HOUR_MS) & (time < end_ms))


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return read_or_empty(spark, archive_path, ARCHIVE_SCHEMA)


def archive_polls(
    polls: DataFrame,
    archive_path: str,
    service: FeedService = FeedService(),
    polls_per_write: int = 1_000_000,
) -> int:
    """Fetch polls missing from the archive, append their final attempts and return their count.

    A large backfill is written in batches, so an interruption loses at most one batch of work.
    """
    archived = read_archive(polls.sparkSession, archive_path)
    missing = materialize(polls.join(archived, "poll_id", "left_anti"))
    missing_count = missing.count()
    num_batches = math.ceil(missing_count / polls_per_write)
    for batch in missing.randomSplit([1.0] * num_batches) if missing_count else ():
        service.fetch(batch).select(archived.columns).write.parquet(
            archive_path, mode="append"
        )
    return missing_count


def plan_gap_requests(feeds: DataFrame, polls: DataFrame) -> DataFrame:
    """Plan requests that cover every gap, each no longer than its feed's configured window."""
    gaps = find_gaps(feeds, polls).toDF("feed_id", "range_start", "range_end")
    return plan_requests(
        gaps.join(feeds.select("feed_id", "api_url", "window_hours"), "feed_id")
    )


def split_windows(records: DataFrame, max_events: int = 50) -> DataFrame:
    """Bisect UTC days until each window has at most ``max_events`` events or is 1 ms long.

    Split points do not depend on the data, so each pass counts nine bisection levels at once. Only
    events in windows still over the limit enter the next pass, and three passes reach 1 ms.
    """
    time = F.col("time")
    day = _window_struct(
        time - F.pmod(time, F.lit(DAY_MS)), F.lit(DAY_MS).cast("bigint"), F.lit(0)
    )
    event_times = get_current_events(records, "time").where(time.isNotNull())
    pending = materialize(event_times.select(time, day.alias("window")))

    def needs_split(window_col: str) -> Column:
        return (F.col(f"{window_col}_events") > max_events) & (
            F.col(f"{window_col}.length") > 1
        )

    final_windows = []
    while True:
        bisected = _with_subwindows(pending)
        counts = materialize(_count_events_by_subwindow(bisected))
        is_candidate = (F.col("level") == 0) | needs_split("parent")
        final_windows.append(counts.where(is_candidate & ~needs_split("window")))
        oversized = counts.where(
            (F.col("level") == _SPLIT_LEVELS_PER_PASS) & needs_split("window")
        )
        if oversized.isEmpty():
            break
        leaf_windows = bisected.select(time, F.element_at("halves", -1).alias("window"))
        pending = materialize(
            leaf_windows.join(oversized.select("window"), "window", "left_semi")
        )
    return reduce(DataFrame.unionByName, final_windows).select(
        "window.start_ms",
        (F.col("window.start_ms") + F.col("window.length")).alias("end_ms"),
        F.col("window_events").alias("events"),
        "window.splits",
    )


def _window_struct(start_ms: Column, length: Column, splits: Column) -> Column:
    return F.struct(
        start_ms.alias("start_ms"), length.alias("length"), splits.alias("splits")
    )


def _with_subwindows(event_times: DataFrame) -> DataFrame:
    """Add ``halves``: the row's ``window``, then each successive half containing its ``time``."""
    start = F.col("start_ms")
    length = F.col("length")
    splits = F.col("splits")
    half_length = F.shiftright(length, 1)
    in_upper_half = F.col("time") >= start + half_length
    next_window = {
        "start_ms": F.when(in_upper_half, start + half_length).otherwise(start),
        "length": F.when(in_upper_half, length - half_length).otherwise(half_length),
        "splits": splits + 1,
    }
    level_cols = [f"level_{level}" for level in range(_SPLIT_LEVELS_PER_PASS + 1)]
    df = event_times.select("time", "window.*")
    for level_col in level_cols:
        df = df.withColumns(
            {level_col: _window_struct(start, length, splits), **next_window}
        )
    return computed_once(df, halves=F.array(*level_cols)).select("time", "halves")


def _count_events_by_subwindow(bisected: DataFrame) -> DataFrame:
    """Count the events in each non-empty ``window`` and in its ``parent`` window."""
    siblings = Window.partitionBy("level", "parent")
    parent = F.get("halves", F.greatest(F.col("level") - 1, F.lit(0))).alias("parent")
    return (
        bisected.groupBy("halves")
        .count()
        .select("*", F.posexplode("halves").alias("level", "window"))
        .groupBy("level", "window", parent)
        .agg(F.sum("count").alias("window_events"))
        .withColumn("parent_events", F.sum("window_events").over(siblings))
    )
