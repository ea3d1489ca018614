"""Streaming jobs that write JSON lines to the hourly-partitioned lake exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake import schemas
from seismolake.functions.times import MINUTE_MS, hour_partition_path, period_start
from seismolake.operators.documents import line_bytes
from seismolake.plans.ingest import IngestLog, land_responses
from seismolake.sources.lake import append_lines
from seismolake.streaming.job import FileSourceJob


class ResponseIngest(FileSourceJob):
    """Validate incoming responses, write their records to the lake and quarantine rejects."""

    input_schema = schemas.FEED_RESPONSES

    def __init__(self, spark: SparkSession, home: str, lake: str):
        super().__init__(spark, home)
        self.lake = lake
        self.log = IngestLog(spark, home)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        land_responses(batch_df, self.lake, self.log, batch_id)

    def result(self) -> DataFrame:
        """Return the outcome of every poll."""
        return self.log.polls.read()


class BufferedDelivery(FileSourceJob):
    """Flush encoded lines to the lake and maintain a manifest of the 60-second buffers."""

    input_schema = schemas.OUTBOX_LINES

    def __init__(self, spark: SparkSession, home: str, lake: str):
        super().__init__(spark, home)
        self.lake = lake
        self.flushes = self.table(
            "flushes",
            "buffer_start TIMESTAMP, folder STRING, poll_id BIGINT, lines BIGINT, n_bytes BIGINT",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        arrival_ts = F.col("arrival_ts")
        return df.select(
            period_start(arrival_ts, MINUTE_MS).alias("buffer_start"),
            hour_partition_path(arrival_ts).alias("folder"),
            "poll_id",
            "line",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        append_lines(batch_df, self.lake, self.delivery_id(batch_id))
        flush_stats_df = batch_df.groupBy("buffer_start", "folder", "poll_id").agg(
            F.count("*").alias("lines"), F.sum(line_bytes()).alias("n_bytes")
        )
        self.flushes.commit(flush_stats_df, batch_id)

    def result(self) -> DataFrame:
        """Return the manifest. Each buffer's totals include late lines from later flushes."""
        return (
            self.flushes.read()
            .groupBy("buffer_start", "folder")
            .agg(
                F.sum("lines").alias("line_count"),
                F.sum("n_bytes").alias("n_bytes"),
                F.count_distinct("poll_id").alias("polls"),
            )
        )
