"""Alerting and audit queries over the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.analytics import runs
from seismolake.plans import alerts
from seismolake.queries import shared_sql as sql
from seismolake.queries.workspace import Workspace
from seismolake.sources.notifications import Topic, open_receipt_journal
from seismolake.sources.recordings import (
    replay_notification,
    skip_wait,
    with_recorded_publish_failures,
)
from seismolake.sources.tables import read_table


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for every failed job or crawler run and read the alerts back."""
    workspace = Workspace(spark, data_dir)
    run_log_path = workspace.input_path("run_events")
    return alerts.record_alerts(
        spark, run_log_path, workspace.path("alerts"), alerts.failure_alerts
    )


FAILURE_ALERTS_SQL = f"""
SELECT DISTINCT event_id, {sql.utc("ts")} AS ts, component, name[:60] AS name,
       name[:60] || ' - ' || coalesce(environment, 'dev') AS subject,
       'ALARM:' || chr(10) || ' ' || name[:60] || ' failed in ' || coalesce(environment, 'dev')
           || '!' AS message
FROM run_events WHERE component = 'job' AND state = 'FAILED'
UNION
SELECT event_id, {sql.utc("ts")}, component, name, NULL, NULL
FROM run_events WHERE component = 'crawler' AND state = 'Failed'
"""


def alert_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all alerts, publish to the replay service until all succeed, and return receipts."""
    workspace = Workspace(spark, data_dir)
    stored_alerts = alerts.record_alerts(
        spark, workspace.input_path("run_events"), workspace.path("alerts")
    )
    replay_alerts = with_recorded_publish_failures(
        stored_alerts, workspace.input("publish_faults")
    )
    topic = Topic("pipeline-alerts", replay_notification, wait=skip_wait)
    has_failures = True
    while has_failures:
        has_failures = topic.publish(replay_alerts, workspace.path("receipts"))
    success_receipts = (
        open_receipt_journal(spark, workspace.path("receipts"))
        .read()
        .where(F.isnull("error"))
    )
    return stored_alerts.join(success_receipts, "event_id").select(
        "event_id",
        "component",
        "subject",
        "message",
        F.col("attempt").alias("attempts"),
        "run_no",
    )


ALERT_PUBLISH_SQL = f"""
WITH alarms AS (
    SELECT name, environment, date_trunc('minute', {sql.utc("ts")}) AS since, min(event_id) AS id
    FROM (SELECT DISTINCT * FROM run_events) WHERE component = 'ingest'
    GROUP BY ALL HAVING sum(errors) > 0
),
alerts AS (
    SELECT event_id, component, subject, coalesce(message, 'Crawler ' || name || ' failed.') message
    FROM ({FAILURE_ALERTS_SQL})
    UNION ALL
    SELECT id, 'ingest', NULL,
           'Ingest ' || name || ' has errors in ' || coalesce(environment, 'dev')
           || strftime(since, ' since %Y-%m-%dT%H:%M:%S UTC.')
    FROM alarms alarm WHERE NOT EXISTS (
        FROM alarms earlier WHERE earlier.since = alarm.since - INTERVAL 1 MINUTE
            AND earlier.name = alarm.name
            AND earlier.environment IS NOT DISTINCT FROM alarm.environment)
),
successes AS (
    (SELECT event_id, 1 AS attempt FROM alerts
     UNION SELECT event_id, attempt + 1 FROM publish_faults)
    EXCEPT SELECT event_id, attempt FROM publish_faults
)
SELECT alerts.*, min(attempt) AS attempts, (min(attempt) + 3) // 4 AS run_no
FROM alerts JOIN successes USING (event_id) WHERE attempt > 0 GROUP BY ALL
"""


def workflow_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily workflow's outcome, flagging jobs that ran before a successful crawl."""
    return runs.audit_workflows(read_table(spark, data_dir, "run_events"))


WORKFLOW_RUN_AUDIT_SQL = f"""
WITH marked AS (
    SELECT *, component || ' ' || state AS what, component = 'job' AND NOT EXISTS (
        FROM run_events crawl WHERE crawl.workflow_id = event.workflow_id
            AND crawl.component = 'crawler' AND crawl.state = 'Succeeded' AND crawl.ts <= event.ts
    ) AS is_ungated
    FROM run_events event WHERE workflow_id IS NOT NULL
)
SELECT workflow_id, min({sql.utc("ts")}) AS first_ts, max({sql.utc("ts")}) AS last_ts,
       count(DISTINCT run_id) FILTER (component = 'job') AS job_runs,
       CASE WHEN bool_or(is_ungated) THEN 'ungated'
            WHEN bool_or(what = 'job SUCCEEDED') THEN 'loaded'
            WHEN bool_or(what IN ('job FAILED', 'job TIMEOUT', 'job STOPPED')) THEN 'job_failed'
            WHEN bool_or(what = 'crawler Succeeded') AND job_runs = 0 THEN 'not_started'
            WHEN bool_or(what = 'crawler Failed') THEN 'crawl_failed'
            ELSE 'unfinished' END AS outcome
FROM marked GROUP BY 1
"""


def job_run_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other active runs of the same job at the start of each curation run."""
    return runs.job_overlaps(read_table(spark, data_dir, "run_events"))


JOB_RUN_OVERLAPS_SQL = f"""
WITH runs AS (
    SELECT name, environment, run_id, min({sql.utc("ts")}) AS started, max({sql.utc("ts")}) AS ended
    FROM run_events WHERE component = 'job' GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM runs other
    WHERE other.name = run.name AND other.environment IS NOT DISTINCT FROM run.environment
      AND other.run_id <> run.run_id AND other.started <= run.started AND other.ended > run.started
) AS already_running
FROM runs run
"""
