"""Base classes for streaming jobs: checkpointing, idempotent batch writes and a result table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismolake.session import session_settings
from seismolake.sources.journal import Journal

# There is no watermark, so state is never evicted. RocksDB with changelog checkpointing keeps the
# cost of a batch proportional to the keys it updates rather than to the total state size. Row
# count tracking is disabled because it would add a lookup to every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and shuffle settings for a streaming query.

    If ``interval`` is None, the query processes the available data and stops. ``partitions``
    defaults to the number of cores; a stateful query keeps the partition count of its first run.
    """

    interval: str | None = "60 seconds"
    files_per_batch: int | None = None
    partitions: int | None = None


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``home``."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.home = home

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as the batch is replayed after a crash."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last committed batch."""

    def start_from(self, stream_df: DataFrame, config: Pace = Pace()) -> StreamingQuery:
        """Start or resume the query on a streaming DataFrame from any source."""
        trigger = (
            {"processingTime": config.interval}
            if config.interval
            else {"availableNow": True}
        )
        num_partitions = config.partitions or self.spark.sparkContext.defaultParallelism
        settings = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
        with session_settings(self.spark, settings):
            return (
                self.transform(stream_df)
                .writeStream.outputMode("update")
                .foreachBatch(self._on_batch)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.home}/progress")
            )

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> Journal:
        return Journal(self.spark, f"{self.home}/{name}", schema, key)

    def delivery_id(self, batch_id: int) -> str:
        """Return an ID for the current batch, stable across restarts and unique across queries."""
        return f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for streaming queries; re-enable it to handle skew within the batch.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.write_batch(batch_df, batch_id)


class FileSourceJob(StreamJob):
    """A streaming job that reads Parquet files as they arrive in a directory."""

    input_schema: ClassVar[str]

    def start(self, input_dir: str, config: Pace = Pace()) -> StreamingQuery:
        # The default maxFileAge would skip files more than a week older than the newest one.
        reader = self.spark.readStream.schema(self.input_schema).option(
            "maxFileAge", "36500d"
        )
        if config.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", config.files_per_batch)
        return self.start_from(reader.parquet(input_dir), config)


class StatefulJob(FileSourceJob):
    """A streaming aggregation that commits its updated groups to a table after every batch."""

    output_schema: ClassVar[str]
    key: ClassVar[Sequence[str]] = ()

    @property
    def output(self) -> Journal:
        return self.table("output", self.output_schema, self.key)

    def to_rows(self, updated_df: DataFrame) -> DataFrame:
        """Convert the groups updated by a batch to output table rows."""
        return updated_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.output.commit(self.to_rows(batch_df), batch_id):
            # The batch is already committed, but it must still run for the state store to advance.
            batch_df.write.save(format="noop", mode="append")

    def result(self) -> DataFrame:
        return self.output.read()


def mark_new_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream and flag each group as ``is_new`` in the batch where it first appears.

    This deduplicates like ``dropDuplicates``, but partial aggregation merges duplicates before
    the shuffle, so a hot key does not overload a single task.
    """
    # In a streaming query, current_timestamp() is the batch timestamp and is stable on restart.
    timestamped_df = df.withColumn("_batch_ts", F.current_timestamp())
    is_new = (F.min("_batch_ts") == F.max("_batch_ts")).alias("is_new")
    return timestamped_df.groupBy(*keys).agg(is_new, *aggregates)


def is_newly_met(condition: Column) -> Column:
    """Build a :func:`mark_new_groups` aggregate: true if ``condition`` first holds in this batch."""
    met_ts = F.when(condition, F.col("_batch_ts"))
    # Compare both min and max, because the clock may have moved backwards between batches.
    return (F.min(met_ts) == F.max(met_ts)) & (F.max(met_ts) == F.current_timestamp())
