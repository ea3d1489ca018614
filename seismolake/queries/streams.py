"""Streaming queries, each replayed from a stored table with a mid-stream stop and restart."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.functions.json_values import is_object
from seismolake.functions.times import HOUR_MS, SECOND_MS
from seismolake.queries import shared_sql as sql
from seismolake.queries.workspace import Workspace, decode_lines
from seismolake.sources.lake import read_lines
from seismolake.sources.recordings import (
    REPLAY_HOURLY_SERVICE,
    only_recorded,
    build_recorded_hourly_polls,
)
from seismolake.streaming import events, landing, monitors
from seismolake.streaming.polling import FeedPolling
from seismolake.streaming.replay import replay


def ingest_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into a new lake and count records per partition and poll time."""
    workspace = Workspace(spark, data_dir)
    replay(
        landing.ResponseIngest(spark, workspace.folder, workspace.lake),
        workspace.input("feed_responses"),
    )
    return (
        decode_lines(read_lines(spark, workspace.lake))
        .groupBy("folder", "generated")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_object(F.col("properties"))).alias("with_properties"),
            F.count("bbox").alias("with_bbox"),
        )
    )


INGEST_STREAM_RESTART_SQL = f"""
WITH {sql.FEED_RECORDS_CTE}
SELECT {sql.hour_folder("arrival_ts")} AS folder, generated, count(*) AS records,
       count(properties) AS with_properties, count(bbox) AS with_bbox
FROM feed_records WHERE outcome = 'ok' GROUP BY ALL
"""


def stream_live_feed_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every feed hourly against recorded responses, stop halfway, then resume and catch up."""
    workspace = Workspace(spark, data_dir)
    feeds = workspace.input("feeds")
    hourly_polls = build_recorded_hourly_polls(workspace.input("hourly_answers"))
    prepare = partial(only_recorded, workspace.store(hourly_polls, "recording"))
    job = FeedPolling(
        spark, workspace.folder, workspace.lake, feeds, REPLAY_HOURLY_SERVICE, prepare
    )
    start_seconds, end_seconds = feeds.agg(
        F.zeroifnull(F.min(F.unix_seconds("range_start"))),
        F.zeroifnull(F.max(F.unix_seconds("range_end"))) + 2 * HOUR_MS // SECOND_MS,
    ).first()
    for now in sorted(((start_seconds + end_seconds) // 2, end_seconds)):
        job.catch_up(datetime.fromtimestamp(now, UTC))
    return job.result()


STREAM_LIVE_FEED_POLL_SQL = f"""
WITH {sql.HOURLY_ATTEMPTS_CTE},
hours AS (
    SELECT feed_id, unnest(range(epoch_us(range_start), epoch_us(range_end), 3600000000)) AS start
    FROM feeds
)
SELECT hours.feed_id, make_timestamp(start) AS window_start, coalesce(number, 0) AS attempts,
       CASE WHEN number IS NULL THEN 'unrecorded' WHEN NOT fetched THEN 'fetch_failed'
            WHEN status <> 200 THEN 'no_document'
            WHEN answer.outcome = 'bad_record' THEN 'bad_record' ELSE 'landed' END AS outcome,
       CASE WHEN answer.outcome = 'ok' THEN len(features) ELSE 0 END AS records,
       CASE WHEN answer.outcome = 'ok' THEN {sql.hour_folder("arrival_ts")} END AS folder
FROM hours LEFT JOIN last_attempts answer
    ON answer.feed_id = hours.feed_id AND epoch_us(answer.window_start) = start
"""


def stream_buffered_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the outbox into a new lake and return the manifest of its 60-second buffers."""
    workspace = Workspace(spark, data_dir)
    job = landing.BufferedDelivery(spark, workspace.folder, workspace.lake)
    return replay(job, workspace.input("outbox_lines"))


STREAM_BUFFERED_DELIVERY_SQL = f"""
SELECT date_trunc('minute', {sql.utc("arrival_ts")}) AS buffer_start,
       {sql.hour_folder("arrival_ts")} AS folder, count(*) AS line_count,
       sum(strlen(line) + 1)::BIGINT AS n_bytes, count(DISTINCT poll_id) AS polls
FROM outbox_lines GROUP BY ALL
"""


def ingest_error_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute windows in which an ingest function reported errors."""
    workspace = Workspace(spark, data_dir)
    return replay(
        monitors.ErrorAlarms(spark, workspace.folder), workspace.input("run_events")
    )


INGEST_ERROR_ALARMS_SQL = f"""
SELECT name, environment, date_trunc('minute', {sql.utc("ts")}) AS window_start,
       sum(errors)::BIGINT AS errors, count(*) AS invocations
FROM (SELECT DISTINCT * FROM run_events) WHERE component = 'ingest'
GROUP BY ALL HAVING sum(errors) > 0
"""


def stream_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingest alarm episode with the times it was raised and cleared."""
    workspace = Workspace(spark, data_dir)
    return replay(
        monitors.ErrorEpisodes(spark, workspace.folder), workspace.input("run_events")
    )


STREAM_ERROR_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, window_start - INTERVAL 1 MINUTE IS DISTINCT FROM lag(window_start) OVER (
        PARTITION BY name, environment ORDER BY window_start) AS raises
    FROM ({INGEST_ERROR_ALARMS_SQL})
)
SELECT name, environment, raised_ts, max(window_start) + INTERVAL 1 MINUTE AS cleared_ts,
       sum(errors)::BIGINT AS errors, max(errors) AS peak_errors
FROM (SELECT *, max(window_start) FILTER (raises) OVER (
          PARTITION BY name, environment ORDER BY window_start) AS raised_ts FROM marked)
GROUP BY 1, 2, 3
"""


def stream_crawl_job_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each successful crawl to the first job start within the next ten minutes."""
    workspace = Workspace(spark, data_dir)
    return replay(
        monitors.CrawlJobHandoff(spark, workspace.folder), workspace.input("run_events")
    )


STREAM_CRAWL_JOB_HANDOFF_SQL = f"""
SELECT crawl.event_id, crawl.workflow_id, {sql.utc("crawl.ts")} AS crawl_ts,
       job.run_id AS job_run_id, {sql.utc("job.ts")} AS job_ts
FROM run_events crawl LEFT JOIN run_events job
    ON job.workflow_id = crawl.workflow_id AND job.component = 'job' AND job.state = 'RUNNING'
   AND job.ts BETWEEN crawl.ts AND crawl.ts + INTERVAL 600 SECONDS
WHERE crawl.component = 'crawler' AND crawl.state = 'Succeeded'
QUALIFY row_number() OVER (PARTITION BY crawl.event_id ORDER BY job.ts, job.run_id) = 1
"""


def stream_feed_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each feed's successful responses that exceed its heartbeat timeout."""
    workspace = Workspace(spark, data_dir)
    job = monitors.FeedSilence(spark, workspace.folder, workspace.input("feeds"))
    return replay(job, workspace.input("feed_responses"))


STREAM_FEED_SILENCE_SQL = f"""
SELECT feed_id, {sql.utc("arrival_ts")} AS last_ts,
       last_ts + to_minutes(coalesce(window_hours, 1)::BIGINT * 60 + 30) AS due_ts,
       lead(last_ts) OVER (PARTITION BY feed_id ORDER BY arrival_ts) AS resumed_ts
FROM (SELECT DISTINCT feed_id, arrival_ts FROM feed_responses WHERE status = 200)
JOIN feeds USING (feed_id)
QUALIFY coalesce(resumed_ts, {sql.utc("range_end")}) > due_ts
"""


def stream_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of ingested reports into the current events table and return it."""
    workspace = Workspace(spark, data_dir)
    return replay(
        events.CurrentEvents(spark, workspace.folder),
        workspace.input("lake_records"),
        batches=3,
    )


STREAM_EVENT_UPSERT_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT net, code, updated, generated, mag, status, count(*) OVER event AS reports,
       min(generated) OVER event AS first_generated
FROM reports WINDOW event AS (PARTITION BY net, code)
QUALIFY row_number() OVER (PARTITION BY net, code ORDER BY
    updated DESC NULLS LAST, generated DESC, mag DESC NULLS LAST, status DESC NULLS LAST) = 1
"""


def stream_strong_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per event that reached magnitude 5, flagged if later revised below 5."""
    workspace = Workspace(spark, data_dir)
    return replay(
        events.StrongEventAlerts(spark, workspace.folder),
        workspace.input("lake_records"),
    )


STREAM_STRONG_EVENT_ALERTS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT net, code, min(generated) FILTER (mag >= 5) AS alert_generated,
       first(mag ORDER BY generated, mag DESC) FILTER (mag >= 5) AS alert_mag, max(mag) AS peak_mag,
       first(mag ORDER BY updated DESC NULLS LAST, generated DESC, mag DESC) AS latest_mag,
       latest_mag < 5 AS retracted
FROM reports WHERE {sql.HAS_MAG} GROUP BY net, code HAVING peak_mag >= 5
"""


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per network in one-hour windows that slide every 15 minutes."""
    workspace = Workspace(spark, data_dir)
    return replay(
        events.SlidingActivity(spark, workspace.folder), workspace.input("lake_records")
    )


STREAM_SLIDING_ACTIVITY_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT time_bucket(INTERVAL 15 MINUTES, epoch_ms("time")) - to_minutes(15 * back) AS window_start,
       net, count(DISTINCT code) AS events, max(mag) FILTER ({sql.HAS_MAG}) AS max_mag
FROM reports, range(4) quarters(back) WHERE "time" IS NOT NULL GROUP BY ALL
"""


def stream_swarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows with at least three events in one grid cell."""
    workspace = Workspace(spark, data_dir)
    return replay(
        events.SwarmSpells(spark, workspace.folder), workspace.input("lake_records")
    )


STREAM_SWARM_SESSIONS_SQL = f"""
WITH {sql.REPORTS_CTE},
marked AS (
    SELECT net, code, "time", floor(lon)::INTEGER AS cell_x, floor(lat)::INTEGER AS cell_y,
           "time" - lag("time") OVER (PARTITION BY cell_x, cell_y ORDER BY "time") AS pause
    FROM reports WHERE {sql.HAS_LOCATION} AND "time" IS NOT NULL
)
SELECT cell_x, cell_y, first_time, max("time") AS last_time, count(DISTINCT (net, code)) AS events
FROM (SELECT *, max("time") FILTER (pause IS NULL OR pause > 3600000) OVER (
          PARTITION BY cell_x, cell_y ORDER BY "time") AS first_time FROM marked)
GROUP BY 1, 2, 3 HAVING count(DISTINCT (net, code)) >= 3
"""
