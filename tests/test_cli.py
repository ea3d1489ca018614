"""The commands, from a feed service through to the warehouse."""

import json

import pytest

from seismolake import schemas
from seismolake.cli import main
from seismolake.plans.run_log import RunLog
from seismolake.sources.feed_service import FeedResponse
from seismolake.sources.notifications import open_receipt_journal
from seismolake.streaming.monitors import CrawlJobHandoff, ErrorAlarms
from tests.rows import (
    timestamp_at,
    make_document,
    feature,
    make_feed,
    table,
    collect_sorted_tuples,
)

TRANSPORT_ARG = f"--transport {__name__}:answer"


def answer(poll, attempt, timeout) -> FeedResponse:
    """One event per poll, twice. The first hour's document also has a bad feature."""
    bad = [None] if "starttime=2026-01-05T03" in poll["url"] else []
    return FeedResponse(
        200,
        json.dumps(make_document(*[feature(poll["url"])] * 2, *bad)),
        timestamp_at(),
    )


def accept_all(records, send_no):
    return [None] * len(records)


def refuse_alert(topic, alert, attempt):
    raise ConnectionError(f"could not send {alert['subject']} to {topic}")


@pytest.fixture
def run(spark, capsys):
    def command(text: str) -> str:
        main(text.split())
        return capsys.readouterr().out

    return command


def test_from_a_backfill_to_the_warehouse(spark, run, tmp_path, database):
    table(spark, schemas.FEEDS, [make_feed(hours=3)]).write.parquet(f"{tmp_path}/feeds")
    archive, lake, log = (
        f"--{name} {tmp_path}/{name}" for name in ("archive", "lake", "log")
    )
    assert "3 polls" in run(
        f"backfill --feeds {tmp_path}/feeds {archive} {TRANSPORT_ARG}"
    )
    assert "rejected=1, records=4" in run(f"ingest {archive} {lake} {log}")
    assert "responses=0" in run(f"ingest {archive} {lake} {log}")
    assert "2 records" in run(f"salvage {lake} {log}")
    tables = f"--source {database}.reports --target {database}.curated"
    assert "source_rows=6, loaded_rows=3" in run(f"daily {lake} {tables} {log}")
    assert "[20260105]" in run(
        f"increment {lake} --target {database}.dated --home {tmp_path}/i"
    )
    assert spark.table(f"{database}.dated").count() == 3
    assert "6 sound lines, 0 faulty" in run(
        f"check {lake} --destination {tmp_path}/damaged"
    )

    for stream in ("crawl-job-handoff", "error-alarms"):
        folders = f"--inbox {tmp_path}/log/events --home {tmp_path}/{stream}"
        run(f"stream --stream {stream} {folders} --once")
    assert (
        CrawlJobHandoff(spark, f"{tmp_path}/crawl-job-handoff")
        .result()
        .first()
        .job_run_id
    )
    assert collect_sorted_tuples(
        ErrorAlarms(spark, f"{tmp_path}/error-alarms").result(), "errors"
    ) == [(1,)]
    assert collect_sorted_tuples(
        RunLog(spark, f"{tmp_path}/log").alerts(), "component"
    ) == [("ingest",)]
    # The service answers the first hour as badly as before.
    assert "1 gaps still open" in run(
        f"heal --feeds {tmp_path}/feeds {lake} {log} {TRANSPORT_ARG}"
    )


def test_a_failed_job_ends_in_a_notification(spark, run, tmp_path, database):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        run(
            f"curate --source {database}.gone --target {database}.curated --log {tmp_path}/log"
        )
    with pytest.raises(SystemExit, match="1 alerts wait"):
        run(f"notify --log {tmp_path}/log --topic duty --send {__name__}:refuse_alert")
    error = open_receipt_journal(spark, f"{tmp_path}/log/receipts").read().first().error
    assert "could not send gone-curate - dev to duty" in error


def test_one_poll_is_delivered(run, tmp_path):
    endpoint = f"--put {__name__}:accept_all --destination {tmp_path}"
    assert "submitted=2" in run(
        f"deliver --api-url https://feed.example {endpoint} {TRANSPORT_ARG}"
    )


def test_a_query_runs_by_name(run, data_dir):
    assert "window_start" in run(f"query --query feed_requests --data-dir {data_dir}")


@pytest.mark.parametrize(
    "text",
    [
        "crawl --lake x --source no_database",
        "stream --stream ingest --inbox x --home y",
    ],
)
def test_incomplete_options_are_explained(run, text):
    with pytest.raises(SystemExit, match="database.table|needs --lake"):
        run(text)
