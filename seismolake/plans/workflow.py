"""Job orchestration. Each stage runs only after the previous one succeeds."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from seismolake.plans.crawl import crawl
from seismolake.plans.curate import LoadCounts, Target, full_refresh
from seismolake.plans.ingest import IngestCounts, ingest_to_lake
from seismolake.plans.run_log import RunLog


class WorkflowCounts(NamedTuple):
    ingest: IngestCounts
    load: LoadCounts


def run_ingest(
    spark: SparkSession, responses_path: str, lake_path: str, log: RunLog
) -> IngestCounts:
    """Run ingest as a logged job. Rejected responses count as errors so they trigger alerts."""
    with log.stage("ingest", "ingest") as run:
        counts = ingest_to_lake(spark, responses_path, lake_path, log.path)
        run.errors = counts.rejected
    return counts


def run_curation(
    spark: SparkSession, database: str, table: str, target: Target, log: RunLog
) -> LoadCounts:
    """Run the full refresh as a logged job. Failures are recorded, alerted on and re-raised."""
    with log.stage("job", f"{table}-curate"):
        return full_refresh(spark, database, table, target)


def crawl_and_curate(
    spark: SparkSession,
    lake_path: str,
    database: str,
    table: str,
    target: Target,
    log: RunLog,
) -> LoadCounts:
    """Run the daily workflow: sync the lake's catalog table, then overwrite the target from it."""
    with log.stage("crawler", f"{table}-crawl"):
        crawl(spark, lake_path, database, table)
    return run_curation(spark, database, table, target, log)


def feed_to_warehouse(
    spark: SparkSession,
    responses_path: str,
    lake_path: str,
    database: str,
    table: str,
    target: Target,
    log: RunLog,
) -> WorkflowCounts:
    """Ingest stored responses, then run the daily workflow. The quarantine is under ``log.path``."""
    counts = run_ingest(spark, responses_path, lake_path, log)
    return WorkflowCounts(
        counts, crawl_and_curate(spark, lake_path, database, table, target, log)
    )
