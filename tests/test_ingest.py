"""Tests for ingesting responses into the lake and recovering quarantined records."""

import json

import pytest

from seismolake import schemas
from seismolake.plans.ingest import (
    IngestCounts,
    IngestLog,
    ingest_to_lake,
    land_responses,
)
from seismolake.plans.salvage import QuarantineRecovery
from seismolake.sources import filesystem
from seismolake.sources.journal import Journal
from tests.metrics import task_metrics
from tests.rows import (
    FOLDER,
    make_document,
    feature,
    read_lake_codes,
    make_response,
    table,
    collect_sorted_tuples,
)

# Synthetic responses; the second and last are intentionally invalid.
RESPONSES = [
    make_response(1, make_document(feature("a"), feature("a"))),
    make_response(2, make_document(feature("b"), feature("c", geometry=None)), hour=22),
    make_response(3, make_document()),
    make_response(4, "<html>", status=503),
]


@pytest.fixture
def responses(spark):
    return table(spark, schemas.FEED_RESPONSES, RESPONSES)


def test_every_response_is_landed_or_quarantined_and_counted(
    spark, tmp_path, responses
):
    lake_path = str(tmp_path / "lake")
    ingest_log = IngestLog(spark, str(tmp_path / "log"))
    assert land_responses(responses, lake_path, ingest_log) == IngestCounts(
        4, rejected=2, records=2
    )
    assert read_lake_codes(lake_path) == [(FOLDER, "a")] * 2
    assert collect_sorted_tuples(ingest_log.polls.read(), "poll_id", "submitted") == [
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert collect_sorted_tuples(
        ingest_log.quarantine.read(), "poll_id", "body", "reason", "faults"
    ) == [
        (
            2,
            RESPONSES[1]["body"],
            "bad_feature",
            [{"field": "geometry", "problem": "missing"}],
        ),
        (4, "<html>", "http_error", None),
    ]


def test_staged_records_are_read_once_and_never_sorted(spark, tmp_path):
    source_path, lake_path, log_path = (
        str(tmp_path / name) for name in ("responses", "lake", "log")
    )
    large_response = make_response(
        5, make_document(*(feature(str(code)) for code in range(1000)))
    )
    table(spark, schemas.FEED_RESPONSES, [*RESPONSES, large_response]).coalesce(
        1
    ).write.parquet(source_path)
    with task_metrics(spark) as stages:
        assert ingest_to_lake(spark, source_path, lake_path, log_path) == IngestCounts(
            5, 2, 1002
        )
    assert sum(stage.rows_read for stage in stages) < 1100
    assert (stages[0].rows_read, stages[0].peak_memory) == (5, 0)


def test_ingest_counts_handle_duplicates_nulls_and_empty_input(spark, tmp_path):
    source_path, lake_path, log_path = (
        str(tmp_path / name) for name in ("responses", "lake", "log")
    )
    edge_cases = [
        RESPONSES[0],
        RESPONSES[0],
        make_response(5, None),
        make_response(None, None, status=None),
    ]
    table(spark, schemas.FEED_RESPONSES, []).write.parquet(source_path)
    assert ingest_to_lake(spark, source_path, lake_path, log_path) == IngestCounts(
        0, 0, 0
    )
    table(spark, schemas.FEED_RESPONSES, edge_cases[:3]).write.parquet(
        source_path, mode="append"
    )
    assert ingest_to_lake(spark, source_path, lake_path, log_path) == IngestCounts(
        3, rejected=1, records=4
    )
    assert ingest_to_lake(spark, source_path, lake_path, log_path) == IngestCounts(
        0, 0, 0
    )
    table(spark, schemas.FEED_RESPONSES, edge_cases[3:]).write.parquet(
        source_path, mode="append"
    )
    assert ingest_to_lake(spark, source_path, lake_path, log_path) == IngestCounts(
        1, rejected=1, records=0
    )

    assert read_lake_codes(lake_path) == [(FOLDER, "a")] * 4
    ingest_log = IngestLog(spark, log_path)
    assert collect_sorted_tuples(ingest_log.polls.read(), "poll_id", "submitted") == [
        (None, 0),
        (1, 2),
        (1, 2),
        (5, 0),
    ]
    reasons = collect_sorted_tuples(ingest_log.quarantine.read(), "poll_id", "reason")
    assert reasons == [(None, "http_error"), (5, "malformed")]


@pytest.mark.parametrize("dies", ["before logging", "before moving", "after moving"])
def test_rerun_after_crash_writes_each_line_exactly_once(
    spark, tmp_path, responses, monkeypatch, dies
):
    def failing_commit(journal, *args):
        if dies == "before logging" and journal.path.endswith("polls"):
            raise OSError
        return real_commit(journal, *args)

    def failing_move_all(*args):
        if dies == "after moving":
            real_move_all(*args)
        raise OSError

    real_commit = Journal.commit
    real_move_all = filesystem.move_all
    source_path, lake_path, log_path = (
        str(tmp_path / name) for name in ("responses", "lake", "log")
    )
    responses.write.parquet(source_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "commit", failing_commit)
        patch.setattr(filesystem, "move_all", failing_move_all)
        ingest_to_lake(spark, source_path, lake_path, log_path)
    ingest_to_lake(spark, source_path, lake_path, log_path)
    assert read_lake_codes(lake_path) == [(FOLDER, "a")] * 2
    assert IngestLog(spark, log_path).polls.read().count() == len(RESPONSES)


def test_recovery_writes_valid_features_exactly_once_after_interruption(
    spark, tmp_path, responses, monkeypatch
):
    def failing_move_all(*_):
        raise OSError

    recovery = QuarantineRecovery(
        spark, str(tmp_path / "lake"), str(tmp_path / "salvage")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "move_all", failing_move_all)
        recovery.run(responses)
    recovery.run(responses)
    recovery.run(responses)

    assert read_lake_codes(recovery.lake) == [("2026/01/06/01", "b")]
    ((poll_id, pos, errors, feature_json),) = collect_sorted_tuples(
        recovery.quarantined()
    )
    assert (poll_id, pos, errors) == (
        2,
        1,
        [{"field": "geometry", "problem": "missing"}],
    )
    assert json.loads(feature_json) == feature("c", geometry=None)
