"""Deliver JSON lines to an endpoint that limits batch size and may reject individual records."""

import logging
import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.operators.documents import line_bytes
from seismolake.operators.packing import BatchLimits, assign_batches
from seismolake.session import Store, scratch_tables, staged
from seismolake.sources.journal import Journal

# Delay in seconds before a batch's first attempt and before each of its five retries.
SEND_BACKOFF_SECONDS = (0, 0, 1, 2, 4, 8)

RECEIPTS_SCHEMA = (
    "record_id BIGINT, poll_id BIGINT, batch_no INT, sends INT, outcome STRING"
)
_RECEIPTS_ARROW_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "poll_id": pa.int64(),
        "batch_no": pa.int32(),
        "sends": pa.int32(),
        "outcome": pa.string(),
    }
)
_MAX_RECEIPTS_IN_MEMORY = 10_000

Record = dict[str, Any]
# Called on executors with one batch of rows and the 1-based attempt number. Sends each row's
# ``line`` and returns an error code per row, null or empty for accepted rows. An exception means
# that no rows were accepted.
Put = Callable[[list[Record], int], Sequence[str | None]]


@dataclass(frozen=True)
class Endpoint:
    """A sink that delivers lines in waves: groups of batches that are each sent by one Spark job.

    A wave contains about ``wave_bytes`` bytes and at most ``wave_batches`` batches per poll.
    """

    put: Put
    limits: BatchLimits = BatchLimits()
    wave_batches: int = 256
    wave_bytes: int = 64 * 2**30
    wait: Callable[[float], None] = time.sleep

    def deliver(self, lines: DataFrame, receipts_path: str) -> DataFrame:
        """Send each poll's lines in ``pos`` order and return a persisted receipt per line.

        ``lines`` requires ``poll_id``, ``pos``, ``record_id`` and ``line``. A record still rejected
        after five retries is marked 'failed' and aborts its poll, leaving later batches 'unsent'.

        Polls are sent in parallel, but batches within a poll must be sent sequentially. Each wave
        runs as a job that commits its receipts, so a rerun with the same path sends only lines
        without a receipt. Delivery is at-least-once: a retried task resends its partition of the
        current wave.
        """
        spark = lines.sparkSession
        receipts = Journal(spark, receipts_path, RECEIPTS_SCHEMA)
        with scratch_tables(spark) as store:
            planned = self._in_waves(lines, store)
            pending = planned.join(
                receipts.read(), ["poll_id", "record_id"], "left_anti"
            )
            with staged(pending, "wave") as staged_lines:
                for (wave_no,) in sorted(
                    staged_lines.select("wave").distinct().collect()
                ):
                    wave_lines = staged_lines.where(F.col("wave") == wave_no)
                    receipts.commit(self._send_wave(wave_lines, receipts.read()))
        return receipts.read()

    def _in_waves(self, lines: DataFrame, store: Store) -> DataFrame:
        """Add each line's ``wave`` and ``first_batch``, its poll's first batch number in that wave.

        Per-poll totals identify polls that may span multiple waves. Only those are batched upfront.
        """
        lines = lines.withColumn("n_bytes", line_bytes())
        n_bytes = F.sum("n_bytes")
        # A batch is full at the record limit, or when the next line would exceed the byte limit.
        max_full_batches = (
            F.count("*") / self.limits.records + 2 * n_bytes / self.limits.n_bytes
        )
        poll_stats = lines.groupBy("poll_id").agg(
            n_bytes.alias("n_bytes"),
            (max_full_batches >= self.wave_batches).alias("is_long"),
        )
        total_bytes, has_large_polls = poll_stats.agg(
            n_bytes, F.bool_or("is_long")
        ).first()
        n_buckets = math.ceil((total_bytes or 1) / self.wave_bytes)
        chunk_no = F.lit(0)
        if has_large_polls:
            large_poll_lines = lines.join(
                poll_stats.where("is_long"), "poll_id", "left_semi"
            )
            lines = lines.join(
                self._wave_borders(large_poll_lines, store), "poll_id", "left"
            )
            prior_boundaries = F.filter(
                "borders", lambda b: b <= F.struct("pos", "record_id")
            )
            chunk_no = F.zeroifnull(F.array_size(prior_boundaries))
        bucket = F.pmod(F.xxhash64("poll_id"), F.lit(n_buckets))
        columns = {
            "wave": chunk_no * n_buckets + bucket,
            "first_batch": chunk_no * self.wave_batches,
        }
        return lines.withColumns(columns).drop("borders")

    def _wave_borders(self, lines: DataFrame, store: Store) -> DataFrame:
        """Compute each poll's wave boundaries (``borders``) using only the line sizes."""
        line_sizes = store(lines.select("poll_id", "pos", "record_id", "n_bytes"))
        return store(
            assign_batches(line_sizes, self.limits)
            .where(F.col("batch_no") >= self.wave_batches)
            .groupBy("poll_id", F.floor(F.col("batch_no") / self.wave_batches))
            .agg(F.min(F.struct("pos", "record_id")).alias("border"))
            .groupBy("poll_id")
            .agg(F.collect_list("border").alias("borders"))
        )

    def _send_wave(self, lines: DataFrame, previous_receipts: DataFrame) -> DataFrame:
        failures = previous_receipts.where(F.col("outcome") == "failed")
        aborted_polls = failures.select(
            "poll_id", F.lit(True).alias("poll_ended")
        ).distinct()
        # An explicit count stops AQE from coalescing partitions that are small but slow to send.
        n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            lines.repartition(n_partitions, "poll_id")
            .join(aborted_polls, "poll_id", "left")
            .sortWithinPartitions("poll_id", "pos", "record_id")
            .mapInArrow(self._send_partition, RECEIPTS_SCHEMA)
        )

    def _send_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        polls = groupby(records, itemgetter("poll_id"))
        receipts = (receipt for _, poll in polls for receipt in self._send_poll(poll))
        for receipt_batch in batched(receipts, _MAX_RECEIPTS_IN_MEMORY):
            yield pa.RecordBatch.from_pylist(receipt_batch, _RECEIPTS_ARROW_SCHEMA)

    def _send_poll(self, records: Iterable[Record]) -> Iterator[Record]:
        aborted = False
        for batch in self._batches(records):
            if aborted or batch[0]["poll_ended"]:
                yield from (_build_receipt(record, 0, "unsent") for record in batch)
                continue
            for receipt in self._send_batch(batch):
                aborted = aborted or receipt["outcome"] == "failed"
                yield receipt

    def _batches(self, records: Iterable[Record]) -> Iterator[list[Record]]:
        """Pack records into batches greedily and set each record's ``batch_no``."""
        batch, n_bytes, batch_offset = [], 0, 0
        for record in records:
            n_bytes += record["n_bytes"]
            if batch and (
                len(batch) == self.limits.records or n_bytes > self.limits.n_bytes
            ):
                yield batch
                batch = []
                n_bytes = record["n_bytes"]
                batch_offset = batch_offset + 1
            record["batch_no"] = record["first_batch"] + batch_offset
            batch.append(record)
        yield batch

    def _send_batch(self, pending: list[Record]) -> Iterator[Record]:
        for attempt, backoff_seconds in enumerate(SEND_BACKOFF_SECONDS, start=1):
            if backoff_seconds:
                self.wait(backoff_seconds)
            try:
                results = list(zip(pending, self.put(pending, attempt), strict=True))
            except Exception:
                logging.getLogger(__name__).exception(
                    "Send %d of a batch failed", attempt
                )
                continue
            yield from (
                _build_receipt(row, attempt, "delivered")
                for row, error in results
                if not error
            )
            pending = [row for row, error in results if error]
            if not pending:
                return
        yield from (
            _build_receipt(row, len(SEND_BACKOFF_SECONDS), "failed") for row in pending
        )


def _build_receipt(record: Record, attempts: int, outcome: str) -> Record:
    return {
        "record_id": record["record_id"],
        "poll_id": record["poll_id"],
        "batch_no": record["batch_no"],
        "sends": attempts,
        "outcome": outcome,
    }
