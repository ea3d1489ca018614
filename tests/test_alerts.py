"""Tests for recording and publishing alerts."""

from seismolake import schemas
from seismolake.plans.alerts import find_ingest_alerts, record_alerts
from seismolake.sources.notifications import Topic, open_receipt_journal
from seismolake.sources.recordings import skip_wait
from tests.calls import CallLog
from tests.rows import make_run_event, table, collect_sorted_tuples


def test_alerts_are_deduplicated_and_retried_until_published(spark, tmp_path):
    def send(topic, alert, attempt):
        call_log.note([alert["event_id"], attempt])
        assert topic == "duty" and alert["name"] in alert["message"]
        if alert["event_id"] == 1 and attempt < 6:
            raise ConnectionError

    log_path = f"{tmp_path}/log"
    receipts_path = f"{tmp_path}/receipts"
    call_log = CallLog(tmp_path / "calls")
    failed_job = make_run_event(1, "job", "FAILED")
    unpublished_counts = []
    for events in (
        [failed_job, failed_job, make_run_event(2, "crawler", "Failed")],
        [failed_job],
        [],
    ):
        table(spark, schemas.RUN_EVENTS, events).write.parquet(log_path, mode="append")
        alerts_df = record_alerts(spark, log_path, str(tmp_path / "alerts"))
        unpublished_counts.append(
            Topic("duty", send, wait=skip_wait).publish(alerts_df, receipts_path)
        )

    assert unpublished_counts == [1, 0, 0]
    assert collect_sorted_tuples(alerts_df, "event_id", "subject") == [
        (1, "job - dev"),
        (2, None),
    ]
    assert collect_sorted_tuples(open_receipt_journal(spark, receipts_path).read()) == [
        *((1, attempt, "ConnectionError()", 1) for attempt in (1, 2, 3, 4)),
        (1, 5, "ConnectionError()", 2),
        (1, 6, None, 2),
        (2, 1, None, 1),
    ]
    assert sorted(call_log.calls()) == [
        *([1, attempt] for attempt in range(1, 7)),
        [2, 1],
    ]


def test_ingest_alerts_only_on_transition_to_error_state(spark):
    events = [
        make_run_event(1, "ingest", "SUCCEEDED", seconds=59, errors=None),
        make_run_event(2, "ingest", "FAILED", seconds=0, errors=1),
        make_run_event(3, "ingest", "FAILED", seconds=60, errors=2),
        make_run_event(4, "ingest", "FAILED", seconds=60, errors=1, environment=None),
        make_run_event(5, "ingest", "SUCCEEDED", seconds=120, errors=0),
        make_run_event(6, "ingest", "FAILED", seconds=180, errors=1),
    ]
    alerts_df = find_ingest_alerts(table(spark, schemas.RUN_EVENTS, events * 2))
    assert collect_sorted_tuples(alerts_df, "event_id") == [(1,), (4,), (6,)]
