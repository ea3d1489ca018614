"""A streaming job that polls the feed service and backfills windows missed during downtime."""

import math
import time
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seismolake import schemas
from seismolake.functions.times import TIMESTAMP_RANGE_MS, HOUR_US, hour_partition_path
from seismolake.plans.backfill import (
    Prepare,
    floor_to_feed_hour,
    plan_requests,
    with_poll_ids,
)
from seismolake.plans.ingest import (
    IngestLog,
    finish_last_delivery,
    land_responses,
    mark_unusable_answers,
)
from seismolake.session import materialize
from seismolake.sources.feed_service import FeedService
from seismolake.streaming.job import Pace, StreamJob


class PollClockSource(DataSource):
    """A streaming source that emits one row per batch: the time range since the last offset.

    The offset is the polling high-water mark. It advances on the hour, unless the ``until_us``
    option pins it to a fixed time.
    """

    @classmethod
    def name(cls) -> str:
        return "seismolake_poll_clock"

    def schema(self) -> str:
        return "after_us BIGINT, until_us BIGINT"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _PollClockReader(self.options.get("until_us"))


class _PollClockReader(DataSourceStreamReader):
    def __init__(self, until_us: str | None):
        self.until_us = until_us

    def initialOffset(self) -> dict:
        return {"us": TIMESTAMP_RANGE_MS[0] * 1000}

    def latestOffset(self) -> dict:
        hour_start_us = time.time_ns() // 1000 // HOUR_US * HOUR_US
        return {"us": int(self.until_us or hour_start_us)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["us"], end["us"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield partition.value


def get_due_polls(feeds: DataFrame, after_us: int, until_us: int) -> DataFrame:
    """Return each feed's one-hour poll windows that end in ``(after_us, until_us]``.

    Windows are aligned to the feed's ``range_start``; the last may extend past ``range_end``.
    """
    max_end_us = F.unix_micros("range_end") + (HOUR_US - 1)
    due_range_cols = {
        "range_start": F.greatest(
            floor_to_feed_hour(F.lit(after_us)), F.col("range_start")
        ),
        "range_end": floor_to_feed_hour(F.least(F.lit(until_us), max_end_us)),
        "window_hours": F.lit(1),
    }
    return with_poll_ids(plan_requests(feeds.withColumns(due_range_cols)))


class FeedPolling(StreamJob):
    """Poll every feed hourly for the previous hour and write the responses to the lake.

    Windows are absolute, so hours missed during downtime are backfilled on restart, in chunks of
    about ``polls_per_batch`` that are logged separately. ``prepare`` may add columns that the
    transport needs and filter out polls that have no recorded response.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        lake: str,
        feeds: DataFrame,
        service: FeedService = FeedService(),
        prepare: Prepare = lambda polls_df: polls_df,
        polls_per_batch: int = 250_000,
    ):
        super().__init__(spark, home)
        self.lake = lake
        self.feeds = feeds
        self.service = service
        self.prepare = prepare
        self.polls_per_batch = polls_per_batch
        self.log = IngestLog(spark, home)

    def start(
        self, until: datetime | None = None, check_every: str = "1 minute"
    ) -> StreamingQuery:
        """Start or resume polling, using the system clock or a clock fixed at ``until``."""
        self.spark.dataSource.register(PollClockSource)
        reader = self.spark.readStream.format(PollClockSource.name())
        if until is not None:
            reader = reader.option("until_us", round(until.timestamp() * 1_000_000))
        return self.start_from(reader.load(), Pace(check_every))

    def catch_up(self, until: datetime | None = None) -> None:
        """Run all due polls, including any batch interrupted by a crash, then stop."""
        query = self.start(until, check_every="100 milliseconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        after_us, until_us = batch_df.first()
        finish_last_delivery(self.lake, self.log.polls)
        logged_df = self.log.polls.read().where(
            f"window_end > timestamp_micros({after_us})"
        )
        pending_df = materialize(
            get_due_polls(self.feeds, after_us, until_us).join(
                logged_df, "poll_id", "anti"
            )
        )
        num_chunks = math.ceil(pending_df.count() / self.polls_per_batch)
        for chunk_id in range(num_chunks):
            self._poll(
                pending_df.where(F.pmod("poll_id", F.lit(num_chunks)) == chunk_id)
            )

    def _poll(self, polls_df: DataFrame) -> None:
        attempted_df = self.service.fetch(self.prepare(polls_df), mark_unusable_answers)
        skipped_df = polls_df.join(attempted_df, "poll_id", "anti").withColumn(
            "attempts", F.lit(0)
        )
        columns = [
            *StructType.fromDDL(schemas.FEED_RESPONSES).names,
            "attempts",
            "fetched",
        ]
        responses_df = attempted_df.select(columns).unionByName(
            skipped_df, allowMissingColumns=True
        )
        land_responses(responses_df, self.lake, self.log)

    def result(self) -> DataFrame:
        """Return each poll's attempt count, outcome, record count and partition folder."""
        outcome = (
            F.when(F.col("attempts") == 0, "unrecorded")
            .when(~F.col("fetched"), "fetch_failed")
            .when(F.col("outcome") == "http_error", "no_document")
            .when(F.col("outcome") == "bad_record", "bad_record")
            .otherwise("landed")
        )
        return self.log.polls.read().select(
            *("feed_id", "window_start", "attempts"),
            outcome.alias("outcome"),
            F.col("submitted").alias("records"),
            F.when(
                F.col("submitted") > 0, hour_partition_path(F.col("arrival_ts"))
            ).alias("folder"),
        )
