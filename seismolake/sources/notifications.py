"""Publish alerts to an unreliable notification service, with retries and delivery receipts."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.session import materialize
from seismolake.sources.journal import Journal

# Backoff in seconds before each attempt within a run.
ATTEMPT_DELAYS = (0, 1, 2, 4)

_RECEIPT_SCHEMA = "event_id BIGINT, attempt INT, error STRING"
_RECEIPT_ARROW_SCHEMA = pa.schema(
    {"event_id": pa.int64(), "attempt": pa.int32(), "error": pa.string()}
)

# Called on executors with the topic, alert row and attempt number (1-based, counted across runs).
# Publishes the row's ``subject`` and ``message``, or raises on failure.
SendFn = Callable[[str, Mapping[str, Any], int], None]


def open_receipt_journal(spark: SparkSession, path: str) -> Journal:
    """Open the receipt journal: one row per publish attempt, with a null ``error`` on success."""
    return Journal(spark, path, f"{_RECEIPT_SCHEMA}, run_no INT")


@dataclass(frozen=True)
class Topic:
    """A notification topic. ``connections`` limits concurrent calls (default: one per core)."""

    name: str
    send: SendFn
    connections: int | None = None
    wait: Callable[[float], None] = time.sleep

    def publish(self, alerts: DataFrame, receipts_path: str) -> int:
        """Publish the alerts with no recorded success, and return the number that still fail.

        A failed alert does not block others and is retried on the next run. Delivery is at least
        once: a task that fails before its receipts are committed resends its alerts.
        """
        spark = alerts.sparkSession
        journal = open_receipt_journal(spark, receipts_path)
        pending_alerts = materialize(
            alerts.join(_summarize_attempts(journal.read()), "event_id", "left")
            .fillna({"tried": 0, "published": False})
            .where("NOT published")
        )
        if pending_alerts.isEmpty():
            return 0
        num_tasks = self.connections or spark.sparkContext.defaultParallelism
        receipts = pending_alerts.repartition(num_tasks, "event_id").mapInArrow(
            self._send_all, _RECEIPT_SCHEMA
        )
        journal.commit(receipts.withColumn("run_no", F.lit(journal.next_entry() + 1)))
        return _summarize_attempts(journal.last_added()).where("NOT published").count()

    def _send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send alerts and yield receipts. A batch's failures retry together to share the backoff."""
        for batch in batches:
            pending_alerts = batch.to_pylist()
            for attempt, delay_seconds in enumerate(ATTEMPT_DELAYS, start=1):
                if not pending_alerts:
                    break
                if delay_seconds:
                    self.wait(delay_seconds)
                receipts = [
                    self._attempt(alert, alert["tried"] + attempt)
                    for alert in pending_alerts
                ]
                yield pa.RecordBatch.from_pylist(receipts, _RECEIPT_ARROW_SCHEMA)
                pending_alerts = [
                    alert
                    for alert, receipt in zip(pending_alerts, receipts)
                    if receipt["error"]
                ]

    def _attempt(self, alert: Mapping[str, Any], attempt: int) -> dict:
        receipt = {"event_id": alert["event_id"], "attempt": attempt, "error": None}
        try:
            self.send(self.name, alert, attempt)
        except Exception as exc:
            receipt["error"] = repr(exc)
        return receipt


def _summarize_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("event_id").agg(
        F.max("attempt").alias("tried"), F.bool_or(F.isnull("error")).alias("published")
    )
