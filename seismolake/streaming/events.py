"""Streaming jobs over the event reports ingested into the lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake import schemas
from seismolake.functions.geo import has_valid_coordinates, grid_cell
from seismolake.functions.records import has_magnitude, known_magnitude
from seismolake.functions.times import HOUR_MS, MINUTE_MS, floor_div, to_instant
from seismolake.operators.events import EVENT_KEY, extract_event_reports
from seismolake.operators.spells import merge_intervals
from seismolake.session import materialize
from seismolake.streaming.job import (
    FileSourceJob,
    StatefulJob,
    is_newly_met,
    mark_new_groups,
)
from seismolake.streaming.touched import matches_any_period, get_affected_day_ranges

_CELL_KEYS = ["cell_x", "cell_y"]
# Sliding window start offsets, in minutes past the hour.
_WINDOW_START_MINUTES = (0, 15, 30, 45)


class CurrentEvents(StatefulJob):
    """Keep the latest report for each event. A stale revision never overwrites a newer one."""

    input_schema = schemas.LAKE_RECORDS
    output_schema = """
        net STRING, code STRING, updated BIGINT, generated BIGINT, mag DOUBLE, status STRING,
        reports BIGINT, first_generated BIGINT
    """
    key = EVENT_KEY

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            extract_event_reports(df)
            .groupBy(*EVENT_KEY)
            .agg(
                F.max(F.struct("updated", "generated", "mag", "status")).alias(
                    "newest"
                ),
                F.count("*").alias("reports"),
                F.min("generated").alias("first_generated"),
            )
            .select("*", "newest.*")
        )


class StrongEventAlerts(StatefulJob):
    """Emit one alert per event that reaches ``min_mag``, retracted if revised below it."""

    input_schema = schemas.LAKE_RECORDS
    output_schema = """
        net STRING, code STRING, alert_generated BIGINT, alert_mag DOUBLE, peak_mag DOUBLE,
        latest_mag DOUBLE, retracted BOOLEAN
    """
    key = EVENT_KEY

    def __init__(self, spark: SparkSession, home: str, min_mag: float = 5.0):
        super().__init__(spark, home)
        self.min_mag = min_mag

    def transform(self, df: DataFrame) -> DataFrame:
        mag = F.col("mag")
        strong_report = F.when(mag >= self.min_mag, F.struct("generated", -mag, mag))
        # Keep state for events below the threshold too: reports can arrive out of order, so the
        # latest one may arrive before an earlier one that reaches the threshold.
        events = (
            extract_event_reports(df)
            .where(has_magnitude())
            .groupBy(*EVENT_KEY)
            .agg(
                F.min(strong_report).alias("first_strong"),
                F.max(mag).alias("peak_mag"),
                F.max(F.struct("updated", "generated", mag))["mag"].alias("latest_mag"),
            )
        )
        return events.where(F.isnotnull("first_strong")).withColumns(
            {
                "alert_generated": F.col("first_strong.generated"),
                "alert_mag": F.col("first_strong.mag"),
                "retracted": F.col("latest_mag") < self.min_mag,
            }
        )


class SlidingActivity(StatefulJob):
    """Compute exact distinct event counts per network in one-hour windows with a 15-minute slide.

    State holds one small row per event and hour instead of each window's full set of codes. The
    four windows starting in that hour are stored as columns, so a report is shuffled at most twice
    instead of once per window. Each batch writes its per-window increments.
    """

    input_schema = schemas.LAKE_RECORDS
    output_schema = "window_start TIMESTAMP, net STRING, events BIGINT, max_mag DOUBLE"

    def transform(self, df: DataFrame) -> DataFrame:
        event_time = F.col("time")
        hours = F.sequence(
            floor_div(event_time - _WINDOW_START_MINUTES[-1] * MINUTE_MS, HOUR_MS),
            floor_div(event_time, HOUR_MS),
        )
        reports = (
            extract_event_reports(df)
            .where(F.isnotnull(to_instant(event_time)))
            .select(*EVENT_KEY, event_time, known_magnitude().alias("mag"))
            .withColumn("hour", F.explode(hours))
        )
        aggregates = []
        for minute in _WINDOW_START_MINUTES:
            in_window = (event_time - _window_start_ms(minute)).between(0, HOUR_MS - 1)
            aggregates += [
                is_newly_met(in_window).alias(f"is_new_{minute}"),
                F.max(F.when(in_window, F.col("mag"))).alias(f"mag_{minute}"),
            ]
        return mark_new_groups(reports, ["hour", *EVENT_KEY], *aggregates).drop(
            "is_new"
        )

    def to_rows(self, updates: DataFrame) -> DataFrame:
        windows = (
            F.struct(
                F.timestamp_millis(_window_start_ms(minute)).alias("window_start"),
                F.count_if(f"is_new_{minute}").alias("events"),
                F.max(f"mag_{minute}").alias("max_mag"),
            )
            for minute in _WINDOW_START_MINUTES
        )
        windows_by_hour = updates.groupBy("hour", "net").agg(
            F.array(*windows).alias("windows")
        )
        has_activity = (F.col("events") > 0) | F.isnotnull("max_mag")
        return windows_by_hour.select("net", F.inline("windows")).where(has_activity)

    def result(self) -> DataFrame:
        windows = self.output.read().groupBy("window_start", "net")
        return windows.agg(
            F.sum("events").alias("events"), F.max("max_mag").alias("max_mag")
        )


def _window_start_ms(minute: int) -> Column:
    return F.col("hour") * HOUR_MS + minute * MINUTE_MS


class SwarmSpells(FileSourceJob):
    """Sessionize events per one-degree grid cell. A late report can merge two sessions.

    A batch extends or merges only the stored sessions in the cells and time range it affects. An
    event may appear in both merged sessions, so distinct counts are recomputed from the stored
    observations for that cell and time range.
    """

    input_schema = schemas.LAKE_RECORDS

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        max_pause_ms: int = HOUR_MS,
        min_events: int = 3,
    ):
        super().__init__(spark, home)
        self.max_pause_ms = max_pause_ms
        self.min_events = min_events
        cell_schema = "cell_x INT, cell_y INT"
        self.sightings = self.table(
            "sightings", f"{cell_schema}, time BIGINT, net STRING, code STRING"
        )
        self.spells = self.table(
            "spells",
            f"{cell_schema}, first BIGINT, last BIGINT, events BIGINT",
            (*_CELL_KEYS, "first", "last"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        valid_reports = extract_event_reports(df).where(
            has_valid_coordinates() & F.isnotnull("time")
        )
        return valid_reports.select(*grid_cell(), "time", *EVENT_KEY)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.sightings.commit(batch.distinct(), batch_id)
        new_observations = self.sightings.last_added()
        max_gap_ms = self.max_pause_ms
        time_bounds = new_observations.groupBy(*_CELL_KEYS).agg(
            (F.min("time") - max_gap_ms).alias("since"),
            (F.max("time") + max_gap_ms).alias("until"),
        )

        def filter_affected_sessions(df: DataFrame) -> DataFrame:
            overlaps_bounds = (F.col("last") >= F.col("since")) & (
                F.col("first") <= F.col("until")
            )
            return (
                df.join(time_bounds, _CELL_KEYS)
                .where(overlaps_bounds)
                .select(df.columns)
            )

        existing_sessions = self.spells.read(batch_id, filter_affected_sessions)
        intervals = existing_sessions.drop("events").union(
            new_observations.select(*_CELL_KEYS, "time", "time")
        )
        merged_sessions = materialize(
            merge_intervals(intervals, _CELL_KEYS, F.lit(max_gap_ms))
        )
        self.spells.revise(
            existing_sessions, self._count_events(merged_sessions), batch_id
        )

    def _count_events(self, sessions: DataFrame) -> DataFrame:
        """Count distinct events per session.

        A time bucket of ``max_pause_ms`` overlaps at most one session per cell, so the cell and
        bucket serve as the join key.
        """
        day_ranges = get_affected_day_ranges(sessions, F.col("first"), F.col("last"))
        first_bucket, last_bucket, event_bucket = (
            floor_div(F.col(name), self.max_pause_ms)
            for name in ("first", "last", "time")
        )
        return (
            self.sightings.read()
            .where(matches_any_period(day_ranges, F.col("time").between))
            .withColumn("slot", event_bucket)
            .join(
                sessions.withColumn(
                    "slot", F.explode(F.sequence(first_bucket, last_bucket))
                ),
                [*_CELL_KEYS, "slot"],
            )
            .groupBy(*sessions.columns)
            .agg(F.count_distinct(*EVENT_KEY).alias("events"))
        )

    def result(self) -> DataFrame:
        swarms = self.spells.read().where(F.col("events") >= self.min_events)
        return swarms.withColumnsRenamed({"first": "first_time", "last": "last_time"})
