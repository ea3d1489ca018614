"""Streaming jobs that monitor the health of ingestion and curation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismolake import schemas
from seismolake.functions.times import HOUR_US, MINUTE_MS, period_start
from seismolake.operators.columns import join_null_safe
from seismolake.operators.ordered import min_after, with_running_aggregates
from seismolake.operators.spells import merge_intervals
from seismolake.session import materialize
from seismolake.streaming.job import FileSourceJob, StatefulJob, mark_new_groups
from seismolake.streaming.touched import timestamp_in_periods, get_affected_day_ranges

_FUNCTION_KEYS = ["name", "environment"]
_MICROSECOND = timedelta(microseconds=1)


class ErrorAlarms(StatefulJob):
    """Raise an alarm for every UTC minute in which an ingest function reports errors.

    Events are deduplicated in streaming state, and each batch appends its per-minute increments.
    """

    input_schema = schemas.RUN_EVENTS
    output_schema = """
        name STRING, environment STRING, window_start TIMESTAMP, errors BIGINT, invocations BIGINT
    """

    def transform(self, df: DataFrame) -> DataFrame:
        events_df = df.where(F.col("component") == "ingest").withColumn(
            "window_start", period_start(F.col("ts"), MINUTE_MS)
        )
        return mark_new_groups(
            events_df, ["event_id", *_FUNCTION_KEYS, "window_start", "errors"]
        )

    def to_rows(self, updated_df: DataFrame) -> DataFrame:
        return _sum_counts_by_minute(
            updated_df.where("is_new").withColumn("invocations", F.lit(1))
        )

    def result(self) -> DataFrame:
        return _sum_counts_by_minute(self.output.read()).where(F.col("errors") > 0)


def _sum_counts_by_minute(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*_FUNCTION_KEYS, "window_start").agg(
        F.sum("errors").alias("errors"), F.sum("invocations").alias("invocations")
    )


class ErrorEpisodes(ErrorAlarms):
    """Track alarm episodes from raised to cleared. A late error can merge two episodes."""

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        schema = """
            name STRING, environment STRING, raised_ts TIMESTAMP, cleared_ts TIMESTAMP,
            errors BIGINT, peak_errors BIGINT
        """
        self.episodes = self.table("episodes", schema, (*_FUNCTION_KEYS, "raised_ts"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        has_errors = F.col("errors") != 0
        minute_ms = F.unix_millis("window_start")
        changed_df = self.output.last_added().where(has_errors)
        changed_df = changed_df.select(
            *_FUNCTION_KEYS, minute_ms, minute_ms + MINUTE_MS
        )
        existing_df = self.episodes.read(
            batch_id,
            lambda df: join_null_safe(
                df, _get_time_bounds(changed_df), _FUNCTION_KEYS, "left_semi"
            ),
        )
        # Only episodes that overlap or are adjacent to a changed minute can grow, shrink or merge.
        raised_ms = F.unix_millis("raised_ts")
        cleared_ms = F.unix_millis("cleared_ts")
        affected_df = materialize(
            join_null_safe(
                existing_df, _get_time_bounds(changed_df), _FUNCTION_KEYS, "inner"
            )
            .where((cleared_ms >= F.col("since")) & (raised_ms <= F.col("until")))
            .select(existing_df.columns)
        )
        bounds_df = materialize(
            _get_time_bounds(
                changed_df.union(
                    affected_df.select(*_FUNCTION_KEYS, raised_ms, cleared_ms)
                )
            )
        )
        day_ranges = get_affected_day_ranges(bounds_df, F.col("since"), F.col("until"))
        counts_df = self.output.read().where(
            has_errors & timestamp_in_periods("window_start", day_ranges)
        )
        counts_df = join_null_safe(counts_df, bounds_df, _FUNCTION_KEYS, "inner").where(
            (minute_ms >= F.col("since")) & (minute_ms < F.col("until"))
        )
        episodes_df = _sessionize_alarms(
            _sum_counts_by_minute(counts_df).where(F.col("errors") > 0)
        )
        self.episodes.revise(affected_df, episodes_df, batch_id)

    def result(self) -> DataFrame:
        return self.episodes.read()


def _get_time_bounds(intervals_df: DataFrame) -> DataFrame:
    """Return each function's earliest start (``since``) and latest end (``until``) in epoch ms."""
    by_function = intervals_df.toDF(*_FUNCTION_KEYS, "since", "until").groupBy(
        *_FUNCTION_KEYS
    )
    return by_function.agg(F.min("since").alias("since"), F.max("until").alias("until"))


def _sessionize_alarms(alarms_df: DataFrame) -> DataFrame:
    """Group consecutive alarm minutes into episodes (gaps and islands).

    The minute minus its row number is constant within an episode. Each window partition has at
    most one row per minute, regardless of how many events a function has.
    """
    start_ms = F.unix_millis("window_start")
    row_num = F.row_number().over(
        Window.partitionBy(*_FUNCTION_KEYS).orderBy("window_start")
    )
    return (
        alarms_df.withColumn("episode", start_ms - row_num.cast("bigint") * MINUTE_MS)
        .groupBy(*_FUNCTION_KEYS, "episode")
        .agg(
            F.min("window_start").alias("raised_ts"),
            F.timestamp_millis(F.max(start_ms) + MINUTE_MS).alias("cleared_ts"),
            F.sum("errors").alias("errors"),
            F.max("errors").alias("peak_errors"),
        )
    )


class CrawlJobHandoff(FileSourceJob):
    """Match each successful crawl to the next job start within ``timeout``.

    A crawl is written immediately and updated when its match arrives, so a missed handoff has
    null job columns. Each batch recomputes only the workflows and days its events affect.
    """

    input_schema = schemas.RUN_EVENTS

    def __init__(
        self, spark: SparkSession, home: str, timeout: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, home)
        self.patience_us = timeout // _MICROSECOND
        self.starts = self.table(
            "job_starts", "workflow_id BIGINT, ts TIMESTAMP, run_id BIGINT"
        )
        schema = """
            event_id BIGINT, workflow_id BIGINT, crawl_ts TIMESTAMP,
            job_run_id BIGINT, job_ts TIMESTAMP
        """
        self.handoffs = self.table("handoffs", schema, ("event_id", "workflow_id"))

    def transform(self, df: DataFrame) -> DataFrame:
        is_crawl_success = (F.col("component") == "crawler") & (
            F.col("state") == "Succeeded"
        )
        is_job_start = (F.col("component") == "job") & (F.col("state") == "RUNNING")
        return df.where(
            is_crawl_success | (is_job_start & F.isnotnull("workflow_id"))
        ).select(
            "event_id", "run_id", "workflow_id", "ts", is_job_start.alias("is_start")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch_df)
        self.starts.commit(events_df.where("is_start"), batch_id)
        workflow_ids_df = events_df.select("workflow_id").distinct()
        timeout_ms = self.patience_us // 1000 + 1
        day_ranges = get_affected_day_ranges(
            events_df, F.unix_millis("ts") - timeout_ms, F.unix_millis("ts")
        )

        def filter_affected_workflows(df: DataFrame) -> DataFrame:
            return df.join(workflow_ids_df, "workflow_id", "left_semi")

        # crawl_ts is immutable, so filtering on it is as safe as filtering on the key.
        in_day_ranges = timestamp_in_periods("crawl_ts", day_ranges)
        existing_df = self.handoffs.read(
            batch_id, lambda df: filter_affected_workflows(df.where(in_day_ranges))
        )
        crawls_df = events_df.where("NOT is_start").select(
            "event_id", "workflow_id", "ts"
        )
        crawls_df = crawls_df.union(
            existing_df.select("event_id", "workflow_id", "crawl_ts")
        )
        starts_df = filter_affected_workflows(
            self.starts.read().where(timestamp_in_periods("ts", day_ranges, timeout_ms))
        )
        # Forward as-of join per workflow: a crawl sorts before job starts with the same timestamp.
        timeline_df = crawls_df.unionByName(starts_df, allowMissingColumns=True)
        job_start = F.when(F.isnotnull("run_id"), F.struct("ts", "run_id"))
        matched_df = with_running_aggregates(
            timeline_df.distinct(),
            ["workflow_id"],
            ["ts", "run_id", "event_id"],
            job=min_after(job_start),
        )
        delay_us = F.unix_micros("job.ts") - F.unix_micros("ts")
        matched_job = F.when(delay_us <= self.patience_us, F.col("job"))
        handoffs_df = matched_df.where(F.isnotnull("event_id")).withColumns(
            {
                "crawl_ts": F.col("ts"),
                "job_run_id": matched_job["run_id"],
                "job_ts": matched_job["ts"],
            }
        )
        self.handoffs.commit(handoffs_df, batch_id)

    def result(self) -> DataFrame:
        return self.handoffs.read()


class FeedSilence(FileSourceJob):
    """Alert on feeds with no successful response within their window plus ``grace_period``.

    Heartbeats are merged into uptime intervals, so the table grows with the number of outages
    rather than the number of polls. A late heartbeat can shorten or remove an outage.
    """

    input_schema = schemas.FEED_RESPONSES

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        feeds: DataFrame,
        grace_period: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, home)
        window_us = F.coalesce("window_hours", F.lit(1)) * HOUR_US
        self.feeds = feeds.select(
            "feed_id",
            (window_us + grace_period // _MICROSECOND).alias("allowance"),
            F.unix_micros("range_end").alias("range_end"),
        )
        # All times are epoch microseconds. ``due`` is set only on intervals followed by an outage.
        self.spells = self.table(
            "spells",
            "feed_id BIGINT, first BIGINT, last BIGINT, due BIGINT, resumed BIGINT",
            ("feed_id", "first"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        arrival_us = F.unix_micros("arrival_ts")
        successful_df = df.where(F.col("status") == 200)
        return successful_df.select(
            "feed_id", arrival_us.alias("first"), arrival_us.alias("last")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        feed_ids_df = batch_df.select("feed_id").distinct()
        existing_df = self.spells.read(
            batch_id, lambda df: df.join(feed_ids_df, "feed_id", "left_semi")
        )
        intervals_df = (
            existing_df.select(batch_df.columns)
            .union(batch_df)
            .join(self.feeds, "feed_id")
        )
        resumed_us = F.lead("first").over(
            Window.partitionBy("feed_id").orderBy("first")
        )
        due_us = F.col("last") + F.col("allowance")
        updated_df = (
            merge_intervals(intervals_df, self.feeds.columns, F.col("allowance"))
            .withColumn("resumed", resumed_us)
            .withColumn(
                "due",
                F.when(F.isnotnull("resumed") | (F.col("range_end") > due_us), due_us),
            )
        )
        self.spells.revise(existing_df, updated_df, batch_id)

    def result(self) -> DataFrame:
        ts_cols = (
            F.timestamp_micros(name).alias(f"{name}_ts")
            for name in ("last", "due", "resumed")
        )
        return self.spells.read().where(F.isnotnull("due")).select("feed_id", *ts_cols)
