"""Event revision history, point-in-time snapshots and reporting latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismolake.functions.times import HOUR_MS, utc_day
from seismolake.operators.events import (
    EVENT_KEY,
    extract_event_reports,
    get_latest_reports,
    unpack_report,
)
from seismolake.operators.ordered import (
    max_before,
    min_after,
    row_number,
    with_running_aggregates,
)
from seismolake.session import materialize


def event_table(records: DataFrame) -> DataFrame:
    """Return the latest report for each event, with its report count and first report time."""
    events = get_latest_reports(records).select(
        *unpack_report("latest"), "reports", "first_generated"
    )
    return events.select(
        *EVENT_KEY,
        F.col("time").alias("event_time"),
        *("updated", "generated", "mag", "status", "place", "lon", "lat", "depth"),
        *("reports", "first_generated"),
    )


def revision_history(records: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per event revision, valid from ``updated`` until the next one."""
    revisions = (
        extract_event_reports(records)
        .where(F.isnotnull("updated"))
        .groupBy(*EVENT_KEY, "updated")
        .agg(
            F.min("generated").alias("first_generated"),
            F.max(F.struct("generated", "mag", "status")).alias("last"),
        )
        .select(*EVENT_KEY, "updated", "first_generated", "last.mag", "last.status")
    )
    history = with_running_aggregates(
        revisions,
        EVENT_KEY,
        ["updated"],
        revision_no=row_number(),
        valid_to=min_after(F.col("updated")),
        previous=max_before(F.struct("updated", "mag")),
    )
    return history.select(
        *EVENT_KEY,
        "updated",
        F.col("revision_no").cast("int"),
        *("valid_to", "first_generated", "mag", "status"),
        (F.col("mag") - F.col("previous.mag")).alias("mag_change"),
    )


def daily_snapshots(records: DataFrame) -> DataFrame:
    """Build a point-in-time snapshot of each network as of the end of every day with a poll.

    An event's state is valid from one report day until the next. States are pre-aggregated by
    network and validity interval, so only the aggregates, not the events, are exploded by day.
    """
    event_window = Window.partitionBy(*EVENT_KEY).orderBy("day")
    states = (
        extract_event_reports(records)
        .groupBy(*EVENT_KEY, utc_day(F.col("generated")).alias("day"))
        .agg(F.max(F.struct("updated", "generated", "mag", "status")).alias("state"))
        .select(
            "net",
            "day",
            F.lead("day").over(event_window).alias("next_day"),
            F.max("state").over(event_window).alias("state"),
            (F.row_number().over(event_window) == 1).alias("is_new"),
        )
    )
    intervals = materialize(
        states.groupBy("net", "day", "next_day").agg(
            F.count("*").alias("events"),
            F.count_if("is_new").alias("new_events"),
            F.count_if(F.col("state.status") == "reviewed").alias("reviewed"),
            F.max("state.mag").alias("max_mag"),
        )
    )
    # The calendar array stays small: one entry per day, regardless of the event count.
    calendar = intervals.agg(F.collect_set("day")).scalar()
    snapshot_days = F.filter(
        "calendar",
        lambda day: (day >= F.col("day"))
        & (F.isnull("next_day") | (day < F.col("next_day"))),
    )
    new_events = F.when(
        F.col("snapshot_day") == F.col("day"), F.col("new_events")
    ).otherwise(0)
    return (
        intervals.withColumn("calendar", calendar)
        .withColumn("snapshot_day", F.explode(snapshot_days))
        .groupBy("snapshot_day", "net")
        .agg(
            F.sum("events").alias("events"),
            F.sum(new_events).alias("new_events"),
            F.sum("reviewed").alias("reviewed"),
            F.max("max_mag").alias("max_mag"),
        )
    )


def report_latency(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the latency from event time to first report, per network."""
    latency = F.col("latency")
    latencies = (
        extract_event_reports(records)
        .where(F.isnotnull("time"))
        .groupBy(*EVENT_KEY)
        .agg(F.min(F.col("generated") - F.col("time")).alias("latency"))
    )
    ranked = with_running_aggregates(
        latencies,
        ["net"],
        ["latency", "code"],
        rank=row_number(),
        rest=row_number(from_end=True),
    )
    n_events = F.col("rank") + F.col("rest") - 1
    return ranked.groupBy("net").agg(
        F.count("*").alias("events"),
        *(
            F.min(F.when(F.col("rank") * 100 >= n_events * pct, latency)).alias(
                f"p{pct}_ms"
            )
            for pct in percentiles
        ),
        F.max(latency).alias("max_ms"),
        F.count_if(latency > HOUR_MS).alias("over_one_hour"),
    )
