"""Tests for streaming jobs with late-arriving data, restarts and replayed micro-batches."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seismolake import schemas
from seismolake.functions.times import HOUR_MS, MINUTE_MS
from seismolake.sources.feed_service import FeedResponse, FeedService
from seismolake.streaming import events, landing, monitors
from seismolake.streaming.job import FileSourceJob, Pace
from seismolake.streaming.polling import FeedPolling
from tests import rows
from tests.calls import CallLog
from tests.metrics import task_metrics
from tests.rows import (
    FOLDER,
    START_MS,
    timestamp_at,
    make_document,
    feature,
    make_record,
    make_response,
    make_run_event,
    collect_sorted_tuples,
)

RUN_ONCE = Pace(interval=None, partitions=2)


@pytest.fixture
def home(tmp_path) -> str:
    return str(tmp_path / "home")


def ingest_batch(job: FileSourceJob, *records: dict) -> None:
    """Write any records to the job's inbox as one Parquet file, then process all available input."""
    input_dir = Path(job.home, "inbox")
    input_dir.mkdir(parents=True, exist_ok=True)
    if records:
        file_name = f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(
            rows.make_arrow_table(job.input_schema, list(records)),
            input_dir / file_name,
        )
    job.start(str(input_dir), RUN_ONCE).awaitTermination()


def simulate_crash_before_commit(job) -> None:
    """Delete the latest checkpoint commit, as if the job crashed after writing its last batch."""
    commits_dir = Path(job.home, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def test_responses_are_ingested_exactly_once_and_idle_restart_writes_nothing(
    spark, tmp_path, home
):
    job = landing.ResponseIngest(spark, home, str(tmp_path / "lake"))
    ingest_batch(
        job, make_response(1, make_document(feature("a"))), make_response(2, "{")
    )
    simulate_crash_before_commit(job)
    ingest_batch(
        job,
        make_response(3, make_document(feature("a"))),
        make_response(4, make_document(feature("b")), hour=-24),
    )
    assert rows.read_lake_codes(job.lake) == [
        ("2026/01/04/03", "b"),
        (FOLDER, "a"),
        (FOLDER, "a"),
    ]
    assert collect_sorted_tuples(job.log.quarantine.read(), "poll_id", "reason") == [
        (2, "malformed")
    ]
    assert job.result().count() == 4

    files_before_restart = rows.read_lake_files(tmp_path)
    ingest_batch(job)
    assert rows.read_lake_files(tmp_path) == files_before_restart


def test_manifests_match_written_data_when_two_streams_share_a_lake(spark, tmp_path):
    lake_path = str(tmp_path / "lake")
    record = {
        "poll_id": 1,
        "line": rows.make_line(code="é"),
        "arrival_ts": timestamp_at(seconds=59),
    }
    for stream_name in ("one", "other"):
        job = landing.BufferedDelivery(spark, str(tmp_path / stream_name), lake_path)
        ingest_batch(job, record)
    simulate_crash_before_commit(job)
    ingest_batch(job, record, record | {"poll_id": 2})
    line_size = len(record["line"]) + 1
    assert collect_sorted_tuples(job.result()) == [
        (timestamp_at(), FOLDER, 3, 3 * line_size, 2)
    ]
    assert sum(map(len, rows.read_lake_files(lake_path).values())) == 4 * line_size


def test_running_stream_processes_new_files(spark, tmp_path, home):
    job = events.CurrentEvents(spark, home)
    ingest_batch(job)
    query = job.start(f"{home}/inbox", Pace(interval="100 milliseconds", partitions=2))
    try:
        pq.write_table(
            rows.make_arrow_table(job.input_schema, [make_record("a")]),
            tmp_path / "a.parquet",
        )
        (tmp_path / "a.parquet").rename(Path(home, "inbox", "a.parquet"))
        query.processAllAvailable()
        assert query.isActive and collect_sorted_tuples(job.result(), "code") == [
            ("a",)
        ]
    finally:
        query.stop()


def test_stale_revision_and_replayed_batch_do_not_overwrite_event(spark, home):
    job = events.CurrentEvents(spark, home)
    ingest_batch(job, make_record(updated=9, mag=3.0))
    simulate_crash_before_commit(job)
    ingest_batch(job, make_record(updated=8, mag=4.0, generated=START_MS + 1))
    assert collect_sorted_tuples(job.result(), "updated", "mag", "reports") == [
        (9, 3.0, 2)
    ]


def test_alert_is_raised_once_and_retracted(spark, home):
    job = events.StrongEventAlerts(spark, home)
    ingest_batch(
        job, make_record("a", updated=1, mag=5.0), make_record("b", updated=2, mag=4.0)
    )
    assert collect_sorted_tuples(job.result(), "code", "retracted") == [("a", False)]
    ingest_batch(
        job, make_record("a", updated=2, mag=4.9), make_record("b", updated=1, mag=6.0)
    )
    assert collect_sorted_tuples(job.result(), "alert_mag", "retracted") == [
        (5.0, True),
        (6.0, True),
    ]


def test_window_deduplicates_events_across_batches(spark, home):
    job = events.SlidingActivity(spark, home)
    ingest_batch(job, make_record("a", mag=1.0))
    simulate_crash_before_commit(job)
    ingest_batch(job, make_record("a", mag=3.0), make_record("b", mag=-9.99))
    expected = [
        (timestamp_at(minutes=start_minute), "aa", 2, 3.0)
        for start_minute in (-45, -30, -15, 0)
    ]
    assert collect_sorted_tuples(job.result()) == expected


def test_report_is_not_shuffled_once_per_window(spark, home):
    job = events.SlidingActivity(spark, home)
    with task_metrics(spark) as stages:
        ingest_batch(
            job,
            *(
                make_record(str(n), time=START_MS + n % 60 * MINUTE_MS)
                for n in range(600)
            ),
        )
    assert 600 < sum(stage.rows_shuffled for stage in stages) < 1200
    counts = [
        count
        for _, count in collect_sorted_tuples(job.result(), "window_start", "events")
    ]
    assert counts == [150, 300, 450, 600, 450, 300, 150]


def test_windows_include_revised_event_times_and_skip_invalid_keys_or_times(
    spark, home
):
    slide_ms = 15 * MINUTE_MS
    first_batch = [
        make_record("a", time=-1, mag=1.0),
        make_record("a", time=-1, mag=1.0),
        make_record("b", mag=None),
    ]
    second_batch = [
        make_record("a", time=slide_ms, mag=2.0),
        make_record("b", time=START_MS + slide_ms, mag=11.0),
    ]
    third_batch = [
        make_record("a", time=0, mag=3.0),
        make_record("a", net="AA", time=3 * slide_ms),
        *first_batch,
    ]
    invalid_records = [
        make_record(None),
        make_record("c", net=None),
        make_record("c", time=None),
    ]
    invalid_records += [make_record("c", time=time) for time in (-(2**63), 2**63 - 1)]
    job = events.SlidingActivity(spark, home)
    reports_by_window = {}
    for batch in (first_batch, second_batch, third_batch):
        ingest_batch(job, *batch, *invalid_records)
        for report in (row["properties"] for row in batch):
            for slide_offset in range(4):
                window_start = timestamp_at(
                    milliseconds=(report["time"] // slide_ms - slide_offset) * slide_ms
                    - START_MS
                )
                reports_by_window.setdefault((window_start, report["net"]), []).append(
                    report
                )
        assert collect_sorted_tuples(job.result()) == [
            (
                *window_key,
                len({report["code"] for report in reports}),
                max(
                    (r["mag"] for r in reports if r["mag"] not in (None, 11.0)),
                    default=None,
                ),
            )
            for window_key, reports in sorted(reports_by_window.items())
        ]


def test_late_error_merges_two_episodes(spark, home):
    first_error, second_error, third_error = (
        make_run_event(n, "ingest", "FAILED", 60 * n, errors=n) for n in (1, 2, 3)
    )
    job = monitors.ErrorEpisodes(spark, home)
    ingest_batch(job, first_error, third_error)
    assert job.result().count() == 2
    ingest_batch(job, second_error, first_error)
    simulate_crash_before_commit(job)
    ingest_batch(job, make_run_event(4, "job", "FAILED"))
    assert collect_sorted_tuples(job.result()) == [
        ("ingest", "dev", timestamp_at(minutes=1), timestamp_at(minutes=4), 6, 3)
    ]


def test_handoff_is_matched_regardless_of_arrival_order(spark, home):
    job = monitors.CrawlJobHandoff(spark, home)
    crawl_events = [
        make_run_event(n, "crawler", "Succeeded", workflow_id=n) for n in (1, 2)
    ]
    job_start_events = [
        make_run_event(10 + n, "job", "RUNNING", 600, workflow_id=n) for n in (1, 2)
    ]
    ingest_batch(job, crawl_events[0], job_start_events[1])
    assert collect_sorted_tuples(job.result(), "event_id", "job_run_id") == [(1, None)]
    ingest_batch(job, crawl_events[1], job_start_events[0])
    simulate_crash_before_commit(job)
    ingest_batch(job, make_run_event(20, "job", "RUNNING", 0, workflow_id=2))
    assert collect_sorted_tuples(job.result(), "event_id", "job_run_id") == [
        (1, 11),
        (2, 20),
    ]


def test_late_heartbeat_clears_reported_gap(spark, home):
    job = monitors.FeedSilence(
        spark, home, rows.table(spark, schemas.FEEDS, [rows.make_feed(hours=3)])
    )
    ingest_batch(
        job,
        make_response(1, "", hour=0),
        make_response(2, "", hour=2),
        make_response(3, "", 503, hour=1),
    )
    expected_gap = (
        1,
        timestamp_at(seconds=5),
        timestamp_at(minutes=90, seconds=5),
        timestamp_at(hours=2, seconds=5),
    )
    assert collect_sorted_tuples(job.result()) == [expected_gap]
    simulate_crash_before_commit(job)
    ingest_batch(job, make_response(4, "", hour=1))
    assert collect_sorted_tuples(job.result()) == []


def test_merged_sessions_count_shared_event_once(spark, home):
    job = events.SwarmSpells(spark, home)
    early_records = [make_record(code, time=0) for code in "abc"]
    ingest_batch(
        job, *early_records, *(make_record(code, time=2 * HOUR_MS) for code in "cde")
    )
    assert job.result().count() == 2
    ingest_batch(job, make_record("f", time=HOUR_MS))
    simulate_crash_before_commit(job)
    ingest_batch(job, make_record("g", time=None))
    assert collect_sorted_tuples(job.result()) == [(10, 20, 0, 2 * HOUR_MS, 6)]


def test_polling_catches_up_without_duplicate_requests(spark, tmp_path, home):
    def fake_transport(poll, attempt, timeout):
        hour = poll["url"].split("starttime=2026-01-05T")[1][:2]
        request_log.note(hour)
        return FeedResponse(
            200, json.dumps(make_document(feature(hour))), timestamp_at()
        )

    request_log = CallLog(tmp_path / "calls")
    feeds_df = rows.table(
        spark, schemas.FEEDS, [rows.make_feed(1, 3.5, window_hours=6)]
    )
    lake_path = str(tmp_path / "lake")
    service = FeedService(fake_transport)
    job = FeedPolling(spark, home, lake_path, feeds_df, service, polls_per_batch=2)
    job.catch_up(until=timestamp_at(hours=1.9))
    assert request_log.calls() == ["03"]
    simulate_crash_before_commit(job)
    job.catch_up()
    assert sorted(request_log.calls()) == ["03", "04", "05", "06"]
    assert rows.read_lake_codes(job.lake) == [
        (FOLDER, hour) for hour in sorted(request_log.calls())
    ]
    assert collect_sorted_tuples(job.result()) == [
        (1, timestamp_at(hours=n), 1, "landed", 1, FOLDER) for n in range(4)
    ]
    assert job.log.polls.next_entry() == 3
