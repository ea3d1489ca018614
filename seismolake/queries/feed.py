"""Queries for feed request planning, fetching, validation and delivery."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.analytics import feed_audit
from seismolake.functions.json_values import get_integer, get_string
from seismolake.operators import documents
from seismolake.operators.packing import pack_batches
from seismolake.plans import backfill, ingest
from seismolake.plans.healing import GapBackfill
from seismolake.plans.salvage import QuarantineRecovery
from seismolake.queries import shared_sql as sql
from seismolake.queries.workspace import Workspace, decode_lines, record_summary_columns
from seismolake.sources.lake import read_lines
from seismolake.sources.recordings import (
    REPLAY_ENDPOINT,
    REPLAY_HOURLY_SERVICE,
    REPLAY_SERVICE,
    only_recorded,
    build_recorded_hourly_polls,
    build_recorded_polls,
    with_recorded_rejections,
)
from seismolake.sources.tables import read_table

logger = logging.getLogger(__name__)

LOOKBACK_AS_OF = datetime(2026, 1, 3, 15, tzinfo=UTC)


def feed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an absolute time window and request URL for each feed and interval."""
    return backfill.plan_requests(read_table(spark, data_dir, "feeds"))


def _requests_sql(ranges_relation: str) -> str:
    return f"""
    SELECT feed_id, make_timestamp(start_us) AS window_start,
           make_timestamp(least(start_us + step, epoch_us(range_end))) AS window_end,
           api_url || '/query?format=geojson'
               || '&starttime=' || strftime(window_start, '%Y-%m-%dT%H:%M:%S')
               || '&endtime=' || strftime(window_end, '%Y-%m-%dT%H:%M:%S') AS url
    FROM (SELECT *, coalesce(window_hours, 1) * 3600000000 AS step,
                 unnest(range(epoch_us(range_start), epoch_us(range_end), step)) AS start_us
          FROM {ranges_relation} WHERE coalesce(window_hours, 1) >= 1)"""


FEED_REQUESTS_SQL = _requests_sql("feeds")


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals of each feed that are not covered by an accepted poll."""
    polls = documents.validate_documents(read_table(spark, data_dir, "feed_responses"))
    return feed_audit.find_gaps(read_table(spark, data_dir, "feeds"), polls)


POLL_GAPS_SQL = f"""
WITH {sql.FEED_RECORDS_CTE},
covered AS (
    SELECT feed_id, window_start, window_end FROM polls
    WHERE outcome IN ('ok', 'empty') AND window_start < window_end
),
starts AS (
    SELECT feed_id, range_start AS moment FROM feeds UNION SELECT feed_id, window_end FROM covered
),
gaps AS (
    SELECT feed_id, moment, least(range_end, (
        SELECT min(window_start) FROM covered
        WHERE covered.feed_id = starts.feed_id AND window_start > moment)) AS resumed
    FROM starts JOIN feeds USING (feed_id)
    WHERE moment >= range_start AND moment < range_end AND NOT EXISTS (
        FROM covered WHERE covered.feed_id = starts.feed_id
            AND window_start <= moment AND moment < window_end)
)
SELECT feed_id, {sql.utc("moment")} AS gap_start, {sql.utc("resumed")} AS gap_end FROM gaps
"""


def gap_refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan backfill requests for the intervals not covered by an accepted poll."""
    polls = documents.validate_documents(read_table(spark, data_dir, "feed_responses"))
    return backfill.plan_gap_requests(read_table(spark, data_dir, "feeds"), polls)


GAP_REFETCH_REQUESTS_SQL = _requests_sql(f"""(
    SELECT feed_id, api_url, window_hours, gap_start AS range_start, gap_end AS range_end
    FROM ({POLL_GAPS_SQL}) JOIN feeds USING (feed_id))""")


def gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hours with gaps from the replay service and read back the ingested records."""
    workspace = Workspace(spark, data_dir)
    remaining_gaps = GapBackfill(spark, workspace.lake, workspace.path("healed")).run(
        workspace.input("feeds"),
        documents.validate_documents(workspace.input("feed_responses")),
        REPLAY_HOURLY_SERVICE,
        partial(
            only_recorded,
            build_recorded_hourly_polls(workspace.input("hourly_answers")),
        ),
    )
    logger.info(
        "%d gaps are still open", workspace.store(remaining_gaps, "open_gaps").count()
    )
    return decode_lines(read_lines(spark, workspace.lake)).select(
        "folder",
        "generated",
        get_integer(F.col("properties"), "$.time").alias("event_time"),
        get_string(F.col("properties"), "$.code").alias("code"),
    )


GAP_BACKFILL_SQL = f"""
WITH open_gaps AS ({POLL_GAPS_SQL}), {sql.HOURLY_ATTEMPTS_CTE},
timed AS (
    SELECT feed_records.*, feed_id, epoch_us(window_start) AS start_us,
           {sql.json_integer("properties", "$.time")} AS event_time,
           event_time::HUGEINT * 1000 AS us
    FROM feed_records JOIN last_attempts USING (poll_id)
    WHERE feed_records.outcome = 'ok' AND json_type(properties, '$.time') IN ('BIGINT', 'UBIGINT')
)
SELECT {sql.hour_folder("arrival_ts")} AS folder, generated, event_time,
       {sql.json_text("properties", "$.code")} AS code
FROM timed JOIN feeds USING (feed_id) JOIN open_gaps USING (feed_id)
WHERE (start_us - epoch_us(range_start)) % 3600000000 = 0
  AND us >= greatest(start_us, epoch_us(gap_start))
  AND us < least(start_us + 3600000000, epoch_us(gap_end))
"""


def backfill_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split request windows to at most 50 events each, for a feed without pagination."""
    return backfill.split_windows(read_table(spark, data_dir, "lake_records"))


BACKFILL_WINDOW_SPLIT_SQL = f"""
WITH RECURSIVE {sql.CURRENT_EVENTS_CTE},
windows AS (
    SELECT floor("time" / 86400000)::BIGINT * 86400000 AS start_ms, start_ms + 86400000 AS end_ms,
           list("time") AS times, 0 AS splits
    FROM current_events WHERE "time" IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT half[1], half[2], [t FOR t IN times IF t >= half[1] AND t < half[2]], splits + 1
    FROM (SELECT *, start_ms + (end_ms - start_ms) // 2 AS cut,
                 unnest([[start_ms, cut], [cut, end_ms]]) AS half
          FROM windows WHERE len(times) > 50 AND end_ms - start_ms > 1)
)
SELECT start_ms, end_ms, len(times) AS events, splits FROM windows
WHERE len(times) > 0 AND (len(times) <= 50 OR end_ms - start_ms = 1)
"""


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with an event time in the hour before ``LOOKBACK_AS_OF``."""
    recent_records = backfill.filter_lookback_window(
        read_table(spark, data_dir, "lake_records"), LOOKBACK_AS_OF
    )
    return recent_records.select("generated", "properties.*").select(
        "net", "code", F.col("time").alias("event_time"), "updated", "generated", "mag"
    )


LOOKBACK_FILTER_SQL = """
SELECT properties.net, properties.code, properties.time AS event_time, properties.updated,
       generated, properties.mag
FROM lake_records
WHERE properties.time >= epoch_ms(TIMESTAMP '2026-01-03 14:00:00')
  AND properties.time < epoch_ms(TIMESTAMP '2026-01-03 15:00:00')
"""


def feed_fetch_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the recorded polls into an archive in two runs: a sample, then the full set."""
    workspace = Workspace(spark, data_dir)
    polls = build_recorded_polls(
        workspace.input("feed_responses"), workspace.input("fetch_faults")
    )
    for poll_batch in (polls.sample(0.5, seed=1), polls):
        backfill.archive_polls(poll_batch, workspace.path("archive"), REPLAY_SERVICE)
    body_bytes = F.octet_length("body").cast("bigint").alias("body_bytes")
    return backfill.read_archive(spark, workspace.path("archive")).select(
        "poll_id", "attempts", "status", "fetched", body_bytes
    )


def _last_attempts_sql(polls_relation: str, success_condition: str) -> str:
    return f"""
    SELECT polls.* REPLACE (if(fault.poll_id IS NULL, polls.status, fault.status) AS status),
           tries.attempt::INTEGER AS attempts, fault.poll_id IS NULL AS answered,
           coalesce(answered AND {success_condition}, false) AS fetched
    FROM {polls_relation} polls CROSS JOIN range(1, 4) tries(attempt)
    LEFT JOIN (SELECT DISTINCT * FROM fetch_faults) fault
        ON fault.poll_id = polls.poll_id AND fault.attempt = tries.attempt
    WHERE fetched OR tries.attempt = 3
    QUALIFY row_number() OVER (PARTITION BY polls.poll_id ORDER BY tries.attempt) = 1"""


FEED_FETCH_ARCHIVE_SQL = f"""
SELECT poll_id, attempts, status, fetched, if(answered, strlen(body), NULL) AS body_bytes
FROM ({_last_attempts_sql("feed_responses", "polls.status < 400")})
"""


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's validation outcome and submitted record count."""
    validated_polls = documents.validate_documents(
        read_table(spark, data_dir, "feed_responses")
    )
    return validated_polls.select("poll_id", "feed_id", "outcome", "submitted")


POLL_OUTCOMES_SQL = f"""
WITH {sql.FEED_RECORDS_CTE}
SELECT poll_id, feed_id, outcome, if(outcome = 'ok', len(features), 0) AS submitted FROM polls
"""


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute poll outcome counts and time range coverage for each feed."""
    polls = documents.validate_documents(read_table(spark, data_dir, "feed_responses"))
    return feed_audit.feed_reliability(read_table(spark, data_dir, "feeds"), polls)


FEED_RELIABILITY_SQL = f"""
WITH {sql.FEED_RECORDS_CTE},
missed AS (
    SELECT feed_id, count(*) AS n, sum(epoch_us(gap_end) - epoch_us(gap_start)) AS us
    FROM ({POLL_GAPS_SQL}) GROUP BY ALL
)
SELECT feed_id, count(poll_id) AS polls, count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome NOT IN ('http_error', 'ok', 'empty')) AS bad_documents,
       coalesce(sum(len(features)) FILTER (outcome = 'ok'), 0)::BIGINT AS records,
       coalesce(min(n), 0) AS gaps,
       CASE WHEN range_end > range_start
            THEN 1 - coalesce(min(us), 0) / (epoch_us(range_end) - epoch_us(range_start))
       END AS coverage
FROM feeds LEFT JOIN polls USING (feed_id) LEFT JOIN missed USING (feed_id)
GROUP BY feed_id, range_start, range_end
"""


def validate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all envelope validation errors in the feed documents."""
    return documents.find_envelope_errors(read_table(spark, data_dir, "feed_responses"))


VALIDATE_ENVELOPE_SQL = f"""
WITH {sql.FEED_RECORDS_CTE}
SELECT poll_id, unnest(faults, recursive := true) FROM envelopes WHERE doc IS NOT NULL
"""


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feature validation errors in the feed documents."""
    return documents.find_feature_errors(read_table(spark, data_dir, "feed_responses"))


VALIDATE_FEATURES_SQL = f"""
WITH {sql.FEED_RECORDS_CTE}
SELECT poll_id, pos, unnest(faults, recursive := true) FROM features
"""


def document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's coerced metadata and verify its declared count and bounding box."""
    return feed_audit.audit_documents(read_table(spark, data_dir, "feed_responses"))


DOCUMENT_AUDIT_SQL = f"""
WITH {sql.FEED_RECORDS_CTE},
outside AS (
    SELECT poll_id, count(*) AS strays FROM feed_records
    WHERE geometry_coordinates[1] NOT BETWEEN bbox[1] AND bbox[4]
       OR geometry_coordinates[2] NOT BETWEEN bbox[2] AND bbox[5]
       OR geometry_coordinates[3] NOT BETWEEN bbox[3] AND bbox[6]
    GROUP BY ALL
)
SELECT poll_id, generated, {sql.json_integer("doc", "$.metadata.status")} AS declared_status,
       {sql.json_integer("doc", "$.metadata.count")} AS declared_count,
       doc ->> '$.metadata.api' AS api, len(polls.features) AS features,
       declared_count = len(polls.features) AS count_matches,
       CASE WHEN len(bbox) = 6 THEN coalesce(strays, 0) END AS outside_bbox
FROM polls LEFT JOIN outside USING (poll_id) WHERE outcome IN ('ok', 'empty', 'bad_record')
"""


def flatten_encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted documents into one JSON line per record for delivery, with byte sizes."""
    validated_polls = documents.validate_documents(
        read_table(spark, data_dir, "feed_responses")
    )
    return (
        documents.flatten(validated_polls, "poll_id")
        .select(
            "poll_id", "pos", *record_summary_columns(), documents.encode_record_line()
        )
        .withColumn("n_bytes", documents.line_bytes())
    )


# Omits ``line`` and ``n_bytes``, which depend on engine-specific JSON serialization.
FLATTENED_RECORDS_SQL = f"""
WITH {sql.FEED_RECORDS_CTE}
SELECT poll_id, pos, {sql.RECORD_SUMMARY_COLUMNS} FROM feed_records WHERE outcome = 'ok'
"""


def ingest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored responses into a new lake and read the records back."""
    workspace = Workspace(spark, data_dir)
    source_path = workspace.input_path("feed_responses")
    logger.info(
        "%s",
        ingest.ingest_to_lake(
            spark, source_path, workspace.lake, workspace.path("log")
        ),
    )
    properties = F.from_json("line", "properties STRING")["properties"].alias(
        "properties"
    )
    return decode_lines(read_lines(spark, workspace.lake)).select(
        "folder", *record_summary_columns(), properties
    )


# Omits ``properties``, which depends on engine-specific JSON serialization.
LANDED_RECORDS_SQL = f"""
WITH {sql.FEED_RECORDS_CTE}
SELECT {sql.hour_folder("arrival_ts")} AS folder, {sql.RECORD_SUMMARY_COLUMNS}
FROM feed_records WHERE outcome = 'ok'
"""


def ingest_fetch_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every recorded poll with retries, deliver its records, and return its receipt."""
    workspace = Workspace(spark, data_dir)
    polls = build_recorded_polls(
        workspace.input("feed_responses"), workspace.input("fetch_faults")
    )
    return ingest.fetch_and_deliver(
        polls, REPLAY_SERVICE, REPLAY_ENDPOINT, workspace.path("receipts")
    )


_USABLE_RESPONSE_CONDITION = """polls.status < 400
    AND (polls.status <> 200 OR outcome IN ('ok', 'empty', 'bad_record'))"""

# Omits ``batches``, which depends on line sizes and thus on engine-specific JSON serialization.
POLL_RECEIPTS_SQL = f"""
WITH {sql.FEED_RECORDS_CTE}
SELECT poll_id, attempts,
       CASE WHEN NOT fetched THEN 'fetch_failed' WHEN status <> 200 THEN 'no_document'
            WHEN last.outcome = 'bad_record' THEN 'bad_record' ELSE 'delivered' END AS outcome,
       if(fetched AND last.outcome = 'ok', len(features), 0) AS submitted
FROM ({_last_attempts_sql("polls", _USABLE_RESPONSE_CONDITION)}) last
"""


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the valid features of documents quarantined for an invalid feature."""
    workspace = Workspace(spark, data_dir)
    recovery = QuarantineRecovery(spark, workspace.lake, workspace.path("salvage"))
    recovery.run(workspace.input("feed_responses"))
    recovered_records = decode_lines(recovery.recovered())
    return recovered_records.select(
        "poll_id", "pos", "bad_features", *record_summary_columns()
    )


QUARANTINE_SALVAGE_SQL = f"""
WITH {sql.FEED_RECORDS_CTE}
SELECT poll_id, pos, bad_features, {sql.RECORD_SUMMARY_COLUMNS}
FROM feed_records WHERE outcome = 'bad_feature' AND generated IS NOT NULL
"""


def batch_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each poll's lines into batches of at most 498 records and 4,000,000 bytes."""
    return pack_batches(read_table(spark, data_dir, "outbox_lines"))


_PACKED_LINES_CTE = """
numbered AS (
    SELECT record_id, poll_id, pos, strlen(line) + 1 AS size,
           row_number() OVER (PARTITION BY poll_id ORDER BY pos, record_id) AS turn
    FROM outbox_lines
),
packed AS (
    SELECT *, 0 AS batch_no, 1 AS held, size AS held_bytes FROM numbered WHERE turn = 1
    UNION ALL
    SELECT next.*, if(fits, batch_no, batch_no + 1), if(fits, held + 1, 1),
           if(fits, held_bytes, 0) + next.size
    FROM packed JOIN numbered next ON next.poll_id = packed.poll_id AND next.turn = packed.turn + 1,
         (SELECT held < 498 AND held_bytes + next.size <= 4000000 AS fits)
)"""

BATCH_PACK_SQL = f"""
WITH RECURSIVE {_PACKED_LINES_CTE}
SELECT poll_id, batch_no, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS records,
       sum(size)::BIGINT AS n_bytes
FROM packed GROUP BY ALL
"""


def batch_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the outbox to the replay endpoint and return one receipt per record."""
    workspace = Workspace(spark, data_dir)
    lines = with_recorded_rejections(
        workspace.input("outbox_lines"), workspace.input("put_faults")
    )
    return REPLAY_ENDPOINT.deliver(lines.drop("arrival_ts"), workspace.path("receipts"))


BATCH_DELIVER_SQL = f"""
WITH RECURSIVE {_PACKED_LINES_CTE},
tried AS (
    SELECT *, (SELECT min(send) FROM range(1, 7) sends(send) WHERE NOT EXISTS (
        FROM put_faults fault
        WHERE fault.record_id = packed.record_id AND send_no = send AND error_code <> ''
    )) AS accepted_at
    FROM packed
),
ended AS (
    SELECT *, batch_no > min(batch_no) FILTER (accepted_at IS NULL) OVER (PARTITION BY poll_id)
        AS is_unsent
    FROM tried
)
SELECT record_id, poll_id, batch_no, if(is_unsent, 0, coalesce(accepted_at, 6))::INTEGER AS sends,
       CASE WHEN is_unsent THEN 'unsent' WHEN accepted_at IS NULL THEN 'failed'
            ELSE 'delivered' END AS outcome
FROM ended
"""
