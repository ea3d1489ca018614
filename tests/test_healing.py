"""Tests for backfilling gaps in the lake from the feed service."""

import json

from seismolake import schemas
from seismolake.functions.times import MINUTE_MS
from seismolake.operators.documents import validate_documents
from seismolake.plans.healing import GapBackfill
from seismolake.sources.feed_service import FeedResponse, FeedService
from seismolake.sources.recordings import skip_wait
from tests import rows
from tests.calls import CallLog
from tests.rows import (
    FOLDER,
    START_MS,
    timestamp_at,
    make_document,
    feature,
    table,
    collect_sorted_tuples,
)


def test_backfill_writes_only_events_in_gaps_and_refetches_only_unfilled_hours(
    spark, tmp_path
):
    def transport(poll, attempt, timeout):
        hour = poll["url"].split("starttime=2026-01-05T")[1][:2]
        call_log.note(hour)
        if hour == "05" and call_log.calls().count("05") <= 3:
            return FeedResponse(503)
        half_hourly_features = (
            feature(properties={"code": minute, "time": START_MS + minute * MINUTE_MS})
            for minute in range(0, 240, 30)
        )
        return FeedResponse(
            200, json.dumps(make_document(*half_hourly_features)), timestamp_at()
        )

    call_log = CallLog(tmp_path / "calls")
    feeds_df = table(spark, schemas.FEEDS, [rows.make_feed(hours=2.5)])
    previous_responses = [
        rows.make_response(1, make_document(), hour=1.5, window_start=timestamp_at()),
        rows.make_response(2, "", hour=2),
    ]
    polls_df = validate_documents(
        table(spark, schemas.FEED_RESPONSES, previous_responses)
    )
    backfill = GapBackfill(spark, str(tmp_path / "lake"), str(tmp_path / "healed"))
    service = FeedService(transport, wait=skip_wait)

    assert collect_sorted_tuples(backfill.run(feeds_df, polls_df, service)) == [
        (1, timestamp_at(hours=2), timestamp_at(hours=2.5))
    ]
    assert rows.read_lake_codes(backfill.lake) == [(FOLDER, 90)]
    for _ in range(2):
        assert backfill.run(feeds_df, polls_df, service).isEmpty()
        assert rows.read_lake_codes(backfill.lake) == [(FOLDER, 90), (FOLDER, 120)]
    assert sorted(call_log.calls()) == ["04", *["05"] * 4]
