"""Fetch polls from the feed service in parallel, with retries."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from seismolake.session import materialize

MAX_ATTEMPTS = 3
# Bounds, in seconds, for the exponential backoff between attempts.
SHORTEST_WAIT, LONGEST_WAIT = 2, 30

_RESPONSE_FIELDS = [
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("arrival_ts", TimestampType()),
]
# Response bodies can be megabytes each, so tasks yield small batches to limit memory use.
_MAX_BODIES_IN_MEMORY = 64


class FeedResponse(NamedTuple):
    """The result of one request. ``status`` is None if no response was received."""

    status: int | None
    body: str | None = None
    arrival_ts: datetime | None = None


# Called on executors with the poll row, the 1-based attempt number and the timeout in seconds.
# An exception counts as a failed attempt with no response.
Transport = Callable[[Mapping[str, Any], int, float], FeedResponse]


def http_transport(
    poll: Mapping[str, Any], attempt: int, timeout: float
) -> FeedResponse:
    """GET the poll's ``url``. URLs come from table data, so only HTTP and HTTPS are allowed.

    The body is returned for any status. Invalid UTF-8 bytes are escaped (e.g. ``\\xff``), which is
    invalid JSON, so the body is quarantined instead of being ingested with altered text.
    """
    try:
        if urlsplit(poll["url"]).scheme not in ("http", "https"):
            return FeedResponse(None)
        try:
            response = urlopen(poll["url"], timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return FeedResponse(
                response.status, response.read().decode("utf-8", "backslashreplace")
            )
    except (OSError, HTTPException, ValueError):
        return FeedResponse(None)


def mark_http_failures(responses: DataFrame) -> DataFrame:
    """Add a ``fetched`` flag that is false for a missing response or an HTTP error status."""
    return responses.withColumn("fetched", (F.col("status") < 400).eqNullSafe(True))


@dataclass(frozen=True)
class FeedService:
    """Feed service client. ``connections`` limits concurrent requests (default: one per core)."""

    transport: Transport = http_transport
    attempts: int = MAX_ATTEMPTS
    timeout_seconds: float = 60.0
    connections: int | None = None
    wait: Callable[[float], None] = time.sleep

    def fetch(
        self,
        polls: DataFrame,
        mark_failures: Callable[[DataFrame], DataFrame] = mark_http_failures,
    ) -> DataFrame:
        """Fetch each poll, retrying until it succeeds or reaches the attempt limit.

        Adds the last attempt's ``status``, ``body``, ``arrival_ts`` and ``fetched``, and the number
        of ``attempts``. Each attempt is one pass over the pending polls, so ``mark_failures`` can
        validate bodies with Spark expressions and executors never sleep during backoff. Every pass
        is checkpointed, so actions on the result do not resend requests.
        """
        n_partitions = (
            self.connections or polls.sparkSession.sparkContext.defaultParallelism
        )
        schema = StructType(polls.schema.fields + _RESPONSE_FIELDS)
        completed, pending = [], polls
        for attempt in range(1, self.attempts + 1):
            fetch_partition = partial(
                _fetch_batches, self.transport, attempt, self.timeout_seconds
            )
            responses = pending.repartition(n_partitions).mapInArrow(
                fetch_partition, schema
            )
            responses = materialize(
                mark_failures(responses).withColumn("attempts", F.lit(attempt))
            )
            pending = responses.where(~F.col("fetched")).select(polls.columns)
            if attempt == self.attempts or pending.isEmpty():
                completed.append(responses)
                break
            completed.append(responses.where("fetched"))
            self.wait(min(max(2 ** (attempt - 1), SHORTEST_WAIT), LONGEST_WAIT))
        return reduce(DataFrame.unionByName, completed)


def _fetch_batches(
    transport: Transport,
    attempt: int,
    timeout: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _MAX_BODIES_IN_MEMORY):
            polls = batch.slice(offset, _MAX_BODIES_IN_MEMORY)
            statuses, bodies, arrival_times = [], [], []
            for poll in polls.to_pylist():
                try:
                    response = transport(poll, attempt, timeout)
                except Exception:
                    logging.getLogger(__name__).exception(
                        "Attempt %d of a poll failed", attempt
                    )
                    response = FeedResponse(None)
                statuses.append(response.status)
                bodies.append(response.body)
                arrival_times.append(response.arrival_ts or datetime.now(UTC))
            yield (
                polls.append_column("status", pa.array(statuses, pa.int32()))
                .append_column("body", pa.array(bodies, pa.string()))
                .append_column(
                    "arrival_ts", pa.array(arrival_times, pa.timestamp("us", "UTC"))
                )
            )
