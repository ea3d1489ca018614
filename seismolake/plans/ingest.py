"""Ingest feed responses as JSON lines into the lake or a delivery endpoint."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seismolake import schemas
from seismolake.operators import documents
from seismolake.session import session_settings, staged, write_and_read
from seismolake.sources.endpoint import Endpoint
from seismolake.sources.feed_service import FeedService, mark_http_failures
from seismolake.sources.filesystem import exists
from seismolake.sources.journal import Journal
from seismolake.sources.lake import commit_delivery, with_arrival_folder, stage_delivery

FAULTS_COLUMN_DDL = "faults ARRAY<STRUCT<field: STRING, problem: STRING>>"
_POLL_LOG_SCHEMA = """
    poll_id BIGINT, feed_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP,
    arrival_ts TIMESTAMP, attempts INT, fetched BOOLEAN, outcome STRING, submitted BIGINT,
    delivery_id STRING
"""
# Each task writes its three staging files concurrently, which avoids sorting by partition.
# With smaller row groups, the three writers buffer less than a single writer does by default.
_STAGING_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "parquet.block.size": str(32 * 2**20),
}


class IngestCounts(NamedTuple):
    responses: int
    rejected: int
    records: int


@dataclass(frozen=True)
class IngestLog:
    """The ingest poll log and quarantine, stored alongside the lake under ``path``."""

    spark: SparkSession
    path: str

    @property
    def polls(self) -> Journal:
        """Every response's outcome and the number of records it submitted."""
        return Journal(self.spark, f"{self.path}/polls", _POLL_LOG_SCHEMA)

    @property
    def quarantine(self) -> Journal:
        """Full rejected responses, with the rejection ``reason`` and feed schema violations."""
        schema = f"{schemas.FEED_RESPONSES}, reason STRING, {FAULTS_COLUMN_DDL}"
        return Journal(self.spark, f"{self.path}/quarantine", schema, key=["poll_id"])


def ingest_to_lake(
    spark: SparkSession, source: str, lake_path: str, log_path: str
) -> IngestCounts:
    """Ingest the responses stored as Parquet at ``source`` into the lake's hourly partitions.

    Polls already in the log are skipped, so the job can run incrementally as the source grows.
    Each poll is ingested exactly once, regardless of where an earlier run failed.
    """
    log = IngestLog(spark, log_path)
    responses = spark.read.schema(schemas.FEED_RESPONSES).parquet(source)
    return land_responses(
        responses.join(log.polls.read(), "poll_id", "left_anti"), lake_path, log
    )


def land_responses(
    responses: DataFrame, lake_path: str, log: IngestLog, batch_id: int | None = None
) -> IngestCounts:
    """Append the records of accepted responses to their arrival-hour partitions.

    Rejected responses are quarantined without blocking the rest. Streaming jobs pass ``batch_id``
    to make the call idempotent. ``attempts`` and ``fetched`` are logged if the responses have
    those columns.
    """
    accepted_expr = F.col("outcome").isin(*documents.ACCEPTED_OUTCOMES)
    null_defaults = dict.fromkeys(
        {"attempts", "fetched"} - set(responses.columns), F.lit(None)
    )
    poll_cols = [*responses.drop("body").columns, "outcome", "faults", "submitted"]
    rejected_body = F.when(~accepted_expr, F.col("body")).alias("body")
    validated = documents.validate_documents(responses)
    records = documents.flatten(validated, *poll_cols, rejected_body, keep_all=True)
    rows = records.select(
        *poll_cols, "body", "pos", documents.encode_record_line()
    ).withColumns({"is_accepted": accepted_expr, "is_first": F.zeroifnull("pos") == 0})
    is_accepted = F.col("is_accepted")
    is_first = F.col("is_first")
    observation = Observation()
    metrics = (
        F.count_if(is_first).alias("responses"),
        F.count_if(~is_accepted).alias("rejected"),
        F.zeroifnull(F.sum(F.when(is_first, F.col("submitted")))).alias("records"),
    )
    # A single pass over the response bodies produces the lake records, quarantine rows and counts.
    with _stage_partitioned(rows.observe(observation, *metrics)) as staged_df:
        polls = staged_df.where(is_first).withColumns(null_defaults)
        rejected = polls.where(~is_accepted).withColumn("reason", F.col("outcome"))
        log.quarantine.commit(rejected, batch_id)
        land_and_log(
            staged_df.where(is_accepted & F.isnotnull("pos")),
            lake_path,
            log.polls,
            polls,
            batch_id,
        )
    return IngestCounts(**observation.get)


@contextmanager
def _stage_partitioned(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage rejected responses, first rows of accepted ones, and other rows in separate partitions.

    The quarantine and the log then scan one row per response, regardless of the record count.
    """
    with ExitStack() as stack:
        with session_settings(rows.sparkSession, _STAGING_SETTINGS):
            staged_df = stack.enter_context(staged(rows, "is_accepted", "is_first"))
        yield staged_df


def land_and_log(
    lines: DataFrame,
    lake_path: str,
    log: Journal,
    rows: DataFrame,
    batch_id: int | None = None,
) -> None:
    """Write ``lines`` to arrival-hour partitions and ``rows`` to the log as a single transaction.

    Files are staged first and count as committed once the log contains their ``delivery_id``.
    Only then are they moved into the lake. If the move is interrupted, the next call completes it.
    """
    finish_last_delivery(lake_path, log)
    if batch_id == log.next_entry() - 1:
        return
    delivery_id = uuid.uuid4().hex
    stage_delivery(with_arrival_folder(lines), lake_path, delivery_id)
    log.commit(rows.withColumn("delivery_id", F.lit(delivery_id)), batch_id)
    commit_delivery(log.spark, lake_path, delivery_id)


def finish_last_delivery(lake_path: str, log: Journal) -> None:
    if last_delivery := log.last_added().select("delivery_id").first():
        commit_delivery(log.spark, lake_path, last_delivery.delivery_id)


def fetch_and_deliver(
    polls: DataFrame, service: FeedService, endpoint: Endpoint, receipts_path: str
) -> DataFrame:
    """Fetch every poll, send its records to ``endpoint``, and return a stored receipt per poll.

    A body that violates the feed schema counts as a failed attempt and is retried; no records are
    sent until the whole document passes validation. The outcome is fetch_failed, no_document,
    bad_record, delivery_failed or delivered. ``receipts_path`` must be a new directory per run.
    """
    if exists(polls.sparkSession, f"{receipts_path}/records"):
        raise FileExistsError(f"{receipts_path} holds the receipts of another run")
    responses = service.fetch(polls, mark_unusable_answers)
    records = documents.flatten(documents.parse_documents(responses), "poll_id")
    lines = records.select(
        "poll_id",
        "pos",
        F.col("pos").cast("bigint").alias("record_id"),
        documents.encode_record_line(),
    )
    delivery_stats = (
        endpoint.deliver(lines, f"{receipts_path}/records")
        .groupBy("poll_id", "batch_no")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("outcome") == "delivered").alias("accepted"),
            F.max("sends").alias("calls"),
        )
        .groupBy("poll_id")
        .agg(*(F.sum(name).alias(name) for name in ("records", "accepted", "calls")))
    )
    outcome = (
        F.when(~F.col("fetched"), "fetch_failed")
        .when(F.col("status") != 200, "no_document")
        .when(F.col("outcome") == "bad_record", "bad_record")
        .when(F.col("accepted") < F.col("records"), "delivery_failed")
        .otherwise("delivered")
    )
    receipts = responses.join(delivery_stats, "poll_id", "left").select(
        "poll_id",
        "attempts",
        outcome.alias("outcome"),
        F.zeroifnull("accepted").alias("submitted"),
        F.zeroifnull("calls").alias("batches"),
    )
    return write_and_read(receipts, f"{receipts_path}/polls")


def mark_unusable_answers(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and a ``fetched`` flag that is false for HTTP failures or invalid bodies."""
    is_usable = (F.col("status") != 200) | F.col("outcome").isin(
        *documents.WELL_FORMED_OUTCOMES
    )
    return mark_http_failures(documents.validate_documents(responses)).select(
        *responses.columns, "outcome", (F.col("fetched") & is_usable).alias("fetched")
    )
