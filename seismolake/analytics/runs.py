"""Audits of the run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.operators.ordered import running_sum, with_running_aggregates


def _is_event(component: str, *states: str) -> Column:
    return (F.col("component") == component) & F.col("state").isin(*states)


def audit_workflows(run_events: DataFrame) -> DataFrame:
    """Classify each workflow's outcome, flagging jobs started without a prior successful crawl."""
    is_job = F.col("component") == "job"
    job_start = F.min(F.when(is_job, F.col("ts")))
    crawl_end = F.min(F.when(_is_event("crawler", "Succeeded"), F.col("ts")))
    outcome = (
        F.when(
            job_start.isNotNull() & (crawl_end.isNull() | (crawl_end > job_start)),
            "ungated",
        )
        .when(F.bool_or(_is_event("job", "SUCCEEDED")), "loaded")
        .when(F.bool_or(_is_event("job", "FAILED", "TIMEOUT", "STOPPED")), "job_failed")
        .when(crawl_end.isNotNull() & job_start.isNull(), "not_started")
        .when(F.bool_or(_is_event("crawler", "Failed")), "crawl_failed")
        .otherwise("unfinished")
    )
    return (
        run_events.where(F.isnotnull("workflow_id"))
        .groupBy("workflow_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct(F.when(is_job, F.col("run_id"))).alias("job_runs"),
            outcome.alias("outcome"),
        )
    )


def job_overlaps(run_events: DataFrame) -> DataFrame:
    """Count the other runs of the same job that were ``already_running`` when each run started.

    Uses a sweep line to avoid a self-join: each run takes the running sum of starts (+1) and
    ends (-1) after all changes at its start timestamp have been applied.
    """
    job_key = ["name", "environment"]
    runs = (
        run_events.where(F.col("component") == "job")
        .groupBy(*job_key, "run_id")
        .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"))
    )
    timeline = runs.selectExpr(
        "*",
        "stack(3, started, 1, false, ended, -1, false, started, 0, true) AS (ts, change, reads)",
    )
    active_count = running_sum(F.col("change"))
    self_count = (F.col("ended") > F.col("started")).cast("bigint")
    return (
        with_running_aggregates(
            timeline, job_key, ["ts", "reads", "run_id"], running=active_count
        )
        .where("reads")
        .select(*runs.columns, (F.col("running") - self_count).alias("already_running"))
    )
