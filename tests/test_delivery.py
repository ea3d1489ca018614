"""Tests for batch delivery to an endpoint."""

import pytest
from pyspark.errors import PythonException

from seismolake import schemas
from seismolake.operators.packing import BatchLimits
from seismolake.sources.endpoint import RECEIPTS_SCHEMA, Endpoint
from seismolake.sources.journal import Journal
from tests.calls import CallLog
from tests.rows import table, collect_sorted_tuples


def make_outbox(spark, *polls: str):
    """Build an outbox DataFrame with one line per character of each poll string."""
    lines = [
        {"record_id": ord(char), "poll_id": poll_id, "pos": pos, "line": char}
        for poll_id, poll in enumerate(polls)
        for pos, char in enumerate(poll)
    ]
    return table(spark, schemas.OUTBOX_LINES, lines[::-1])


def make_flaky_endpoint(
    log: CallLog, rejection_counts: dict[str, int], **options
) -> Endpoint:
    """Build an endpoint that rejects each line the given number of times."""

    def put(records, attempt):
        log.note("".join(record["line"] for record in records))
        return [
            "Busy" if attempt <= rejection_counts.get(r["line"], 0) else ""
            for r in records
        ]

    return Endpoint(put, wait=log.note, **options)


def summarize_receipts(receipts_df) -> dict[str, tuple]:
    return {
        chr(row[0]): row[1:]
        for row in collect_sorted_tuples(receipts_df, "record_id", "sends", "outcome")
    }


def test_retries_only_rejected_records_and_reading_receipts_does_not_resend(
    spark, tmp_path
):
    call_log = CallLog(tmp_path / "calls")
    receipts_df = make_flaky_endpoint(call_log, {"b": 1, "d": 2}).deliver(
        make_outbox(spark, "abcd"), f"{tmp_path}/r"
    )
    assert [attempts for attempts, _ in summarize_receipts(receipts_df).values()] == [
        1,
        2,
        1,
        3,
    ]
    assert receipts_df.count() == 4
    assert call_log.calls() == ["abcd", "bd", 1, "d"]


@pytest.mark.parametrize("wave_batches", [1, 256])
def test_exhausted_retries_abort_only_affected_poll(spark, tmp_path, wave_batches):
    call_log = CallLog(tmp_path / "calls")
    endpoint = make_flaky_endpoint(
        call_log, {"c": 6}, limits=BatchLimits(records=2), wave_batches=wave_batches
    )
    assert summarize_receipts(
        endpoint.deliver(make_outbox(spark, "abcdef", "vwxyz"), f"{tmp_path}/r")
    ) == {
        **dict.fromkeys("abdvwxyz", (1, "delivered")),
        "c": (6, "failed"),
        **dict.fromkeys("ef", (0, "unsent")),
    }
    first_poll_calls = [
        call for call in call_log.calls() if call not in ("vw", "xy", "z")
    ]
    assert first_poll_calls == ["ab", "cd", "c", 1, "c", 2, "c", 4, "c", 8, "c"]


def test_endpoint_exception_counts_as_attempt(spark, tmp_path):
    def put(records, attempt):
        if attempt < 3:
            raise ConnectionError if attempt == 1 else KeyError
        return [None] * len(records)

    receipts_df = Endpoint(put).deliver(make_outbox(spark, "ab"), f"{tmp_path}/r")
    assert summarize_receipts(receipts_df) == dict.fromkeys("ab", (3, "delivered"))


def test_delivery_resumes_after_last_committed_wave(spark, tmp_path):
    def crashing_put(records, attempt):
        if records[0]["line"] == "c":
            raise SystemExit
        return [None]

    options = {"limits": BatchLimits(records=1), "wave_batches": 2}
    with pytest.raises(PythonException):
        Endpoint(crashing_put, **options).deliver(
            make_outbox(spark, "abcde"), f"{tmp_path}/r"
        )
    call_log = CallLog(tmp_path / "calls")
    receipts_df = make_flaky_endpoint(call_log, {}, **options).deliver(
        make_outbox(spark, "abcde"), f"{tmp_path}/r"
    )
    assert call_log.calls() == ["c", "d", "e"]
    assert summarize_receipts(receipts_df) == dict.fromkeys("abcde", (1, "delivered"))
    assert collect_sorted_tuples(receipts_df, "batch_no") == [
        (batch_no,) for batch_no in range(5)
    ]


def test_waves_respect_byte_limit_and_rerun_sends_only_new_polls(spark, tmp_path):
    call_log = CallLog(tmp_path / "calls")
    receipts_path = f"{tmp_path}/r"
    make_flaky_endpoint(call_log, {}, wave_bytes=4).deliver(
        make_outbox(spark, *"abcdef"), receipts_path
    )
    assert Journal(spark, receipts_path, RECEIPTS_SCHEMA).next_entry() > 1
    receipts_df = make_flaky_endpoint(call_log, {}).deliver(
        make_outbox(spark, *"abcdefg"), receipts_path
    )
    assert (
        sorted(call_log.calls())
        == list(summarize_receipts(receipts_df))
        == list("abcdefg")
    )


def test_partial_batches_count_towards_wave_limit(spark, tmp_path):
    call_log = CallLog(tmp_path / "calls")
    receipts_path = f"{tmp_path}/r"
    endpoint = make_flaky_endpoint(
        call_log, {}, limits=BatchLimits(n_bytes=3), wave_batches=4
    )
    receipts_df = endpoint.deliver(make_outbox(spark, "abcde", "z"), receipts_path)
    assert collect_sorted_tuples(
        Journal(spark, receipts_path, RECEIPTS_SCHEMA).last_added(), "record_id"
    ) == [(ord("e"),)]
    assert summarize_receipts(receipts_df) == dict.fromkeys("abcdez", (1, "delivered"))
