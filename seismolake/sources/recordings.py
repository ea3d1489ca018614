"""Replay recorded traffic to rerun fetching and delivery without calling live systems.

Recorded responses and faults are joined to each poll or record as extra columns, so replay scales
to recordings of any size.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.sources.endpoint import SEND_BACKOFF_SECONDS, Endpoint, Record
from seismolake.sources.feed_service import MAX_ATTEMPTS, FeedResponse, FeedService


def build_recorded_polls(responses: DataFrame, faults: DataFrame) -> DataFrame:
    """Rebuild polls from stored responses, with their ``recorded`` response and transient faults."""
    faults_by_poll = (
        faults.where(F.col("attempt").between(1, MAX_ATTEMPTS))
        .groupBy("poll_id")
        .agg(F.collect_set(F.struct("attempt", "status")).alias("recorded_faults"))
    )
    polls = responses.withColumn("recorded", F.struct(*FeedResponse._fields)).drop(
        *FeedResponse._fields
    )
    return polls.join(faults_by_poll, "poll_id", "left")


def build_recorded_hourly_polls(responses: DataFrame) -> DataFrame:
    """Collect the ``recorded`` responses per feed and hour, ordered by attempt.

    Hours whose first attempt was not recorded are dropped.
    """
    return (
        responses.where(F.col("attempt").between(1, MAX_ATTEMPTS))
        .groupBy("feed_id", "window_start")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("attempt", *FeedResponse._fields))
            ).alias("recorded")
        )
        .where(F.col("recorded")[0]["attempt"] == 1)
    )


def only_recorded(hours: DataFrame, polls: DataFrame) -> DataFrame:
    """Inner join hourly polls to their responses from :func:`build_recorded_hourly_polls`."""
    return polls.join(hours, ["feed_id", "window_start"])


def with_recorded_publish_failures(alerts: DataFrame, faults: DataFrame) -> DataFrame:
    """Add ``refused_attempts``: the attempt numbers on which publishing each alert failed."""
    failures = faults.groupBy("event_id").agg(
        F.collect_set("attempt").alias("refused_attempts")
    )
    return alerts.join(failures, "event_id", "left")


def with_recorded_rejections(lines: DataFrame, faults: DataFrame) -> DataFrame:
    """Add ``rejected_sends``: the send attempts on which the endpoint rejected each line."""
    rejections = (
        faults.where(
            (F.col("error_code") != "")
            & F.col("send_no").between(1, len(SEND_BACKOFF_SECONDS))
        )
        .groupBy("record_id")
        .agg(F.collect_set("send_no").alias("rejected_sends"))
    )
    return lines.join(rejections, "record_id", "left")


def _replay_answer(
    poll: Mapping[str, Any], attempt: int, timeout: float
) -> FeedResponse:
    response = FeedResponse(**poll["recorded"])
    for fault in poll["recorded_faults"] or ():
        if fault["attempt"] == attempt:
            return response._replace(status=fault["status"], body=None)
    return response


def _replay_hourly_answer(
    poll: Mapping[str, Any], attempt: int, timeout: float
) -> FeedResponse:
    """Return the latest response recorded at or before ``attempt``."""
    *_, latest = (
        response for response in poll["recorded"] if response["attempt"] <= attempt
    )
    return FeedResponse(*map(latest.get, FeedResponse._fields))


def replay_notification(topic: str, alert: Mapping[str, Any], attempt: int) -> None:
    if attempt in (alert["refused_attempts"] or ()):
        raise ConnectionError(f"{topic} did not take attempt {attempt}")


def _replay_put(records: list[Record], send_no: int) -> list[str | None]:
    return [
        "rejected" if send_no in (record.get("rejected_sends") or ()) else None
        for record in records
    ]


def skip_wait(seconds: float) -> None:
    """Skip the retry backoff, since replayed responses do not depend on elapsed time."""


REPLAY_SERVICE = FeedService(transport=_replay_answer, wait=skip_wait)
REPLAY_HOURLY_SERVICE = FeedService(transport=_replay_hourly_answer, wait=skip_wait)
REPLAY_ENDPOINT = Endpoint(put=_replay_put, wait=skip_wait)
