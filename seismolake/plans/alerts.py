"""Generate alerts from failed runs and ingest errors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake import schemas
from seismolake.functions.times import MINUTE_MS, iso_seconds, period_start
from seismolake.operators.columns import join_null_safe
from seismolake.sources.tables import read_or_empty

ALERTS_SCHEMA = """
    event_id BIGINT, ts TIMESTAMP, component STRING, name STRING, subject STRING, message STRING
"""

# Job alert templates, formatted with the job name and environment. Notification services limit
# the subject length, so the name is truncated.
SUBJECT_TEMPLATE = "%s - %s"
MESSAGE_TEMPLATE = "ALARM:\n %s failed in %s!"
MAX_NAME_LENGTH = 60
DEFAULT_ENVIRONMENT = "dev"
CRAWLER_MESSAGE_TEMPLATE = "Crawler %s failed."
INGEST_MESSAGE_TEMPLATE = "Ingest %s has errors in %s since %s UTC."


def failure_alerts(run_events: DataFrame) -> DataFrame:
    """Return one alert per failed job or crawl. Only job alerts have a subject and a message."""
    job_failed = (F.col("component") == "job") & (F.col("state") == "FAILED")
    crawler_failed = (F.col("component") == "crawler") & (F.col("state") == "Failed")
    name = F.when(job_failed, F.substring("name", 1, MAX_NAME_LENGTH)).otherwise(
        F.col("name")
    )
    environment = F.coalesce("environment", F.lit(DEFAULT_ENVIRONMENT))
    alerts = run_events.where(job_failed | crawler_failed).select(
        "event_id",
        "ts",
        "component",
        name.alias("name"),
        F.when(job_failed, F.format_string(SUBJECT_TEMPLATE, name, environment)).alias(
            "subject"
        ),
        F.when(job_failed, F.format_string(MESSAGE_TEMPLATE, name, environment)).alias(
            "message"
        ),
    )
    return alerts.distinct()


def find_ingest_alerts(run_events: DataFrame) -> DataFrame:
    """Return one alert per ingest function and UTC minute with errors after an error-free minute.

    The alert is identified by the function's minimum ``event_id`` in that minute.
    """
    minute_keys = ["name", "environment", "ts"]
    error_minutes = (
        run_events.where(F.col("component") == "ingest")
        .withColumn("ts", period_start(F.col("ts"), MINUTE_MS))
        .select("event_id", *minute_keys, "errors")
        .distinct()
        .groupBy(minute_keys)
        .agg(F.min("event_id").alias("event_id"), F.sum("errors").alias("errors"))
        .where(F.col("errors") > 0)
    )
    next_minute = F.timestamp_millis(F.unix_millis("ts") + MINUTE_MS)
    suppressed_minutes = error_minutes.select(
        "name", "environment", next_minute.alias("ts")
    )
    environment = F.coalesce("environment", F.lit(DEFAULT_ENVIRONMENT))
    message = F.format_string(
        INGEST_MESSAGE_TEMPLATE, "name", environment, iso_seconds(F.col("ts"))
    )
    return join_null_safe(
        error_minutes, suppressed_minutes, minute_keys, "left_anti"
    ).select(
        "event_id",
        "ts",
        F.lit("ingest").alias("component"),
        "name",
        message.alias("message"),
    )


def all_alerts(run_events: DataFrame) -> DataFrame:
    """Return all job, crawler and ingest alerts, each with a message to publish."""
    failures = failure_alerts(run_events).withColumn(
        "message",
        F.coalesce("message", F.format_string(CRAWLER_MESSAGE_TEMPLATE, "name")),
    )
    return failures.unionByName(
        find_ingest_alerts(run_events), allowMissingColumns=True
    )


def record_alerts(
    spark: SparkSession,
    run_log_path: str,
    alerts_path: str,
    find_alerts: Callable[[DataFrame], DataFrame] = all_alerts,
) -> DataFrame:
    """Append the run log's new alerts to the table at ``alerts_path`` and return that table."""
    alerts = find_alerts(spark.read.schema(schemas.RUN_EVENTS).parquet(run_log_path))
    new_alerts = alerts.join(
        read_or_empty(spark, alerts_path, ALERTS_SCHEMA), "event_id", "left_anti"
    )
    new_alerts.write.parquet(alerts_path, mode="append")
    return read_or_empty(spark, alerts_path, ALERTS_SCHEMA)
