"""Tests for request planning, fetch retries, and archiving or delivering responses."""

import io
import json
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql import functions as F

from seismolake import schemas
from seismolake.plans import backfill
from seismolake.plans.ingest import fetch_and_deliver
from seismolake.sources import feed_service
from seismolake.sources.endpoint import Endpoint
from seismolake.sources.feed_service import FeedResponse, FeedService, http_transport
from seismolake.sources.recordings import skip_wait
from tests.calls import CallLog
from tests.rows import (
    timestamp_at,
    make_document,
    feature,
    make_feed,
    table,
    collect_sorted_tuples,
)


def polls(spark, count: int):
    feeds_df = table(
        spark, schemas.FEEDS, [make_feed(n, hours=1) for n in range(count)]
    )
    return backfill.plan_requests(feeds_df).select(
        F.col("feed_id").alias("poll_id"), "*"
    )


def make_scripted_transport(call_log: CallLog, *responses_by_poll: list[FeedResponse]):
    def transport(poll, attempt, timeout):
        call_log.note([poll["poll_id"], attempt])
        return responses_by_poll[poll["poll_id"]][attempt - 1]

    return transport


def test_windows_cover_long_range_contiguously_and_last_is_truncated(spark):
    requests_df = backfill.plan_requests(
        table(spark, schemas.FEEDS, [make_feed(hours=9000.5)])
    )
    windows = collect_sorted_tuples(requests_df, "window_start", "window_end", "url")
    assert [w[:2] for w in windows] == [
        (timestamp_at(hours=hour), timestamp_at(hours=min(hour + 1, 9000.5)))
        for hour in range(9001)
    ]
    assert windows[0][2] == (
        "https://feed.example/1/query?format=geojson"
        "&starttime=2026-01-05T03:00:00&endtime=2026-01-05T04:00:00"
    )


def test_retries_failed_polls_after_delay_without_duplicate_requests(spark, tmp_path):
    call_log, delays = CallLog(tmp_path / "calls"), []
    transport = make_scripted_transport(
        call_log,
        [FeedResponse(204)],
        [FeedResponse(None), FeedResponse(200, "é")],
        [FeedResponse(400)] * 3,
    )
    fetched_df = FeedService(transport, wait=delays.append).fetch(polls(spark, 3))
    expected = [
        (0, 1, 204, None, True),
        (1, 2, 200, "é", True),
        (2, 3, 400, None, False),
    ]
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                fetched_df, "poll_id", "attempts", "status", "body", "fetched"
            )
            == expected
        )
    assert sorted(call_log.calls()) == [[0, 1], [1, 1], [1, 2], [2, 1], [2, 2], [2, 3]]
    assert delays == [2, 2]


def test_transport_exception_fails_only_current_attempt(spark):
    def transport(poll, attempt, timeout):
        if attempt <= 2 * poll["poll_id"]:
            raise TimeoutError
        return FeedResponse(200)

    fetched_df = FeedService(transport, wait=skip_wait).fetch(polls(spark, 3))
    expected = [(0, 1, 200), (1, 3, 200), (2, 3, None)]
    assert (
        collect_sorted_tuples(fetched_df, "poll_id", "attempts", "status") == expected
    )


def test_resumed_backfill_fetches_only_unarchived_polls(spark, tmp_path):
    call_log = CallLog(tmp_path / "calls")
    archive_path = str(tmp_path / "archive")
    service = FeedService(
        make_scripted_transport(
            call_log, *[[FeedResponse(200, " not\nchecked ", timestamp_at())]] * 7
        )
    )
    assert backfill.archive_polls(polls(spark, 2), archive_path, service) == 2
    assert (
        backfill.archive_polls(
            polls(spark, 7), archive_path, service, polls_per_write=3
        )
        == 5
    )
    assert backfill.archive_polls(polls(spark, 7), archive_path, service) == 0
    assert sorted(call_log.calls()) == [[poll_id, 1] for poll_id in range(7)]
    archived_rows = collect_sorted_tuples(
        backfill.read_archive(spark, archive_path), "poll_id", "body", "arrival_ts"
    )
    assert archived_rows == [
        (poll_id, " not\nchecked ", timestamp_at()) for poll_id in range(7)
    ]


def test_delivers_only_fully_valid_documents_in_record_order(spark, tmp_path):
    def make_ok_response(*features, **fields) -> FeedResponse:
        return FeedResponse(200, json.dumps(make_document(*features, **fields)))

    def put(records, attempt):
        codes = [json.loads(record["line"])["properties"]["code"] for record in records]
        delivery_log.note(codes)
        return ["Refused" if code == "refused" else None for code in codes]

    delivery_log = CallLog(tmp_path / "sent")
    invalid_response = make_ok_response(feature("never"), None)
    transport = make_scripted_transport(
        CallLog(tmp_path / "calls"),
        [invalid_response, make_ok_response(*(feature(str(n)) for n in range(500)))],
        [invalid_response] * 3,
        [FeedResponse(304)],
        [make_ok_response(feature("never"), generated=None)],
        [make_ok_response()],
        [make_ok_response(feature("refused"))],
    )
    service = FeedService(transport, wait=skip_wait)
    endpoint = Endpoint(put, wait=skip_wait)
    assert collect_sorted_tuples(
        fetch_and_deliver(polls(spark, 6), service, endpoint, f"{tmp_path}/r")
    ) == [
        (0, 2, "delivered", 500, 2),
        (1, 3, "fetch_failed", 0, 0),
        (2, 1, "no_document", 0, 0),
        (3, 1, "bad_record", 0, 0),
        (4, 1, "delivered", 0, 0),
        (5, 1, "delivery_failed", 0, 6),
    ]
    accepted_codes = [
        code for codes in delivery_log.calls() for code in codes if code != "refused"
    ]
    assert accepted_codes == [str(n) for n in range(500)]


class _FakeHttpResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("result", "answer"),
    [
        (_FakeHttpResponse("é".encode()), FeedResponse(200, "é")),
        (_FakeHttpResponse(b'"\xff"'), FeedResponse(200, r'"\xff"')),
        (
            HTTPError(
                "https://feed.example", 503, "", None, _FakeHttpResponse(b"Busy")
            ),
            FeedResponse(503, "Busy"),
        ),
        (URLError("no route"), FeedResponse(None)),
        (TimeoutError(), FeedResponse(None)),
    ],
)
def test_http_transport_converts_results_and_errors_to_responses(
    monkeypatch, result, answer
):
    def fake_urlopen(url, timeout):
        assert (url, timeout) == ("https://feed.example", 9)
        if isinstance(result, Exception):
            raise result
        return result

    monkeypatch.setattr(feed_service, "urlopen", fake_urlopen)
    assert http_transport({"url": "https://feed.example"}, 1, 9) == answer


def test_http_transport_rejects_file_urls():
    assert http_transport({"url": f"file://{__file__}"}, 1, 9) == FeedResponse(None)
