"""Run a job from the command line: ``python -m seismolake <command> --help``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from seismolake import schemas
from seismolake.plans import (
    backfill,
    compaction,
    crawl,
    curate,
    ingest,
    line_check,
    workflow,
)
from seismolake.plans.healing import GapBackfill
from seismolake.plans.run_log import RunLog
from seismolake.plans.salvage import QuarantineRecovery
from seismolake.queries.index import QUERIES
from seismolake.session import build_session
from seismolake.sources.database import DatabaseTable
from seismolake.sources.endpoint import Endpoint
from seismolake.sources.feed_service import FeedService
from seismolake.sources.lake import read_numbered_lines
from seismolake.sources.notifications import Topic
from seismolake.sources.warehouse import Warehouse
from seismolake.streaming import events, landing, monitors
from seismolake.streaming.job import Pace
from seismolake.streaming.polling import FeedPolling

# Maps each stream to its job class and the option it requires besides --inbox and --home.
STREAMS = {
    "ingest": (landing.ResponseIngest, "lake"),
    "buffered-delivery": (landing.BufferedDelivery, "lake"),
    "error-alarms": (monitors.ErrorAlarms, None),
    "error-episodes": (monitors.ErrorEpisodes, None),
    "crawl-job-handoff": (monitors.CrawlJobHandoff, None),
    "feed-silence": (monitors.FeedSilence, "feeds"),
    "current-events": (events.CurrentEvents, None),
    "strong-event-alerts": (events.StrongEventAlerts, None),
    "sliding-activity": (events.SlidingActivity, None),
    "swarms": (events.SwarmSpells, None),
}

_HTTP = "seismolake.sources.feed_service:http_transport"

# argparse settings by parameter name. A command's options come from its function signature.
_OPTIONS = {
    "api_url": {"help": "base address of the feed service"},
    "archive": {"help": "Parquet table of raw responses"},
    "data_dir": {"help": "folder that holds the input tables"},
    "destination": {"help": "new folder for the result"},
    "environment": {"help": "name of the deployment, for the run log and its alerts"},
    "feeds": {"help": "Parquet table of feeds"},
    "home": {"help": "folder for the job's saved progress and its tables"},
    "hours": {"type": int, "help": "how far to look back"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "jdbc_options": {
        "help": "JSON file of JDBC options, to load a SQL database instead"
    },
    "lake": {"help": "root folder of the hourly lake"},
    "log": {"help": "folder for run events, alerts and the quarantine"},
    "once": {"action": "store_true", "help": "take what is due now, then stop"},
    "put": {"help": "module:function that sends one batch to the endpoint"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of those below",
    },
    "send": {"help": "module:function that publishes one alert"},
    "source": {"help": "the lake's catalog table, as database.table"},
    "stream": {"choices": list(STREAMS)},
    "target": {"help": "the warehouse table, as database.table"},
    "topic": {"help": "name of the notification topic, which is passed to --send"},
    "transport": {
        "help": "module:function that answers one poll; by default an HTTP GET"
    },
}


def run_backfill(spark: SparkSession, feeds: str, archive: str, transport: str = _HTTP):
    """Fetch the time windows in each feed's range that are missing from the archive."""
    polls = backfill.with_poll_ids(backfill.plan_requests(_read_feeds(spark, feeds)))
    return f"{backfill.archive_polls(polls, archive, _create_feed_service(transport))} polls fetched"


def run_deliver(
    spark: SparkSession,
    api_url: str,
    put: str,
    destination: str,
    hours: int = 1,
    transport: str = _HTTP,
):
    """Poll one feed over the lookback window and send its records to an endpoint."""
    now = datetime.now(UTC)
    feed_rows = [(0, api_url, hours, now - timedelta(hours=hours), now)]
    requests = backfill.plan_requests(spark.createDataFrame(feed_rows, schemas.FEEDS))
    polls = backfill.with_poll_ids(requests)
    endpoint = Endpoint(pkgutil.resolve_name(put))
    receipt = ingest.fetch_and_deliver(
        polls, _create_feed_service(transport), endpoint, destination
    ).first()
    if receipt.outcome != "delivered":
        raise SystemExit(str(receipt))
    return receipt


def run_poll(
    spark: SparkSession,
    feeds: str,
    lake: str,
    home: str,
    once: bool = False,
    transport: str = _HTTP,
):
    """Poll every feed hourly and ingest the responses into the lake."""
    job = FeedPolling(
        spark, home, lake, _read_feeds(spark, feeds), _create_feed_service(transport)
    )
    if once:
        job.catch_up()
    else:
        job.start().awaitTermination()


def run_ingest(
    spark: SparkSession, archive: str, lake: str, log: str, environment: str = "dev"
):
    """Validate stored responses and append their records to the lake."""
    return workflow.run_ingest(spark, archive, lake, RunLog(spark, log, environment))


def run_salvage(spark: SparkSession, lake: str, log: str):
    """Recover valid features from quarantined documents and write them to the lake."""
    recovery = QuarantineRecovery(spark, lake, f"{log}/salvage")
    recovery.run(ingest.IngestLog(spark, log).quarantine.read())
    return f"{recovery.recovered().count()} records recovered so far"


def run_heal(
    spark: SparkSession, feeds: str, lake: str, log: str, transport: str = _HTTP
):
    """Backfill the time ranges not covered by an accepted poll in the ingest log."""
    polls = ingest.IngestLog(spark, log).polls.read()
    gap_backfill = GapBackfill(spark, lake, f"{log}/healed")
    gaps = gap_backfill.run(
        _read_feeds(spark, feeds), polls, _create_feed_service(transport)
    )
    return f"{gaps.count()} gaps still open"


def run_crawl(spark: SparkSession, lake: str, source: str):
    """Register or update the lake's catalog table."""
    _, partitions, schema, skipped, too_large = crawl.crawl(
        spark, lake, *_parse_table_name(source)
    )
    return (
        f"{len(partitions.added)} folders added, {len(partitions.dropped)} dropped\n"
        f"{skipped} lines skipped, {too_large} of them too large\n{schema.treeString()}"
    )


def run_curate(
    spark: SparkSession,
    source: str,
    target: str,
    log: str,
    environment: str = "dev",
    jdbc_options: str | None = None,
):
    """Overwrite the warehouse table with curated rows from the lake's catalog table."""
    table = _resolve_target(spark, target, jdbc_options)
    run_log = RunLog(spark, log, environment)
    return workflow.run_curation(spark, *_parse_table_name(source), table, run_log)


def run_daily(
    spark: SparkSession,
    lake: str,
    source: str,
    target: str,
    log: str,
    environment: str = "dev",
    jdbc_options: str | None = None,
):
    """Crawl the lake, then curate it into the warehouse table."""
    table = _resolve_target(spark, target, jdbc_options)
    run_log = RunLog(spark, log, environment)
    return workflow.crawl_and_curate(
        spark, lake, *_parse_table_name(source), table, run_log
    )


def run_increment(spark: SparkSession, lake: str, target: str, home: str):
    """Incrementally curate the dates with new files since the last run."""
    table = Warehouse(spark, *_parse_table_name(target), by_date=True)
    return f"dates rebuilt: {curate.curate_new_files(lake, table, home)}"


def run_check(spark: SparkSession, lake: str, destination: str):
    """Copy the lake's invalid lines to a quarantine, with their locations and errors."""
    result = line_check.quarantine_invalid_lines(
        read_numbered_lines(spark, lake), destination
    )
    return f"{result.sound} sound lines, {result.faulty} faulty"


def run_notify(spark: SparkSession, log: str, topic: str, send: str):
    """Publish pending job, crawler and ingest alerts."""
    alerts = RunLog(spark, log).alerts()
    receipts_path = f"{log}/receipts"
    if failed_count := Topic(topic, pkgutil.resolve_name(send)).publish(
        alerts, receipts_path
    ):
        raise SystemExit(
            f"{failed_count} alerts wait for the next run; their errors are in {receipts_path}"
        )


def run_compact(spark: SparkSession, lake: str, destination: str):
    """Write a compacted Parquet copy of the lake."""
    compaction.compact_lake(spark, lake, destination).show()


def run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    home: str,
    lake: str | None = None,
    feeds: str | None = None,
    once: bool = False,
):
    """Run a streaming job on the files that arrive in a directory."""
    job_class, required_option = STREAMS[stream]
    options = {"lake": lake, "feeds": feeds and _read_feeds(spark, feeds)}
    if required_option and options[required_option] is None:
        raise SystemExit(f"The stream {stream} needs --{required_option}")
    job_kwargs = {required_option: options[required_option]} if required_option else {}
    config = Pace(interval=None) if once else Pace()
    job_class(spark, home, **job_kwargs).start(inbox, config).awaitTermination()


def run_query(
    spark: SparkSession, query: str, data_dir: str, destination: str | None = None
):
    """Run a named query on a data directory, and show or save the result."""
    result = QUERIES[query](spark, data_dir)
    if destination:
        result.write.parquet(destination)
    else:
        result.show()


COMMANDS: Sequence[Callable] = (
    run_backfill,
    run_deliver,
    run_poll,
    run_ingest,
    run_salvage,
    run_heal,
    run_crawl,
    run_curate,
    run_daily,
    run_increment,
    run_check,
    run_notify,
    run_compact,
    run_stream,
    run_query,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("seismolake").setLevel(logging.INFO)
    report = arguments.pop("command")(build_session(), **arguments)
    if report is not None:
        print(report)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seismolake")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.removeprefix("run_")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=_describe_queries() if command is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            option_kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, **option_kwargs, **_OPTIONS[parameter.name])
    return parser


def _describe_queries() -> str:
    return "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )


def _read_feeds(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FEEDS).parquet(path)


def _create_feed_service(transport: str) -> FeedService:
    return FeedService(pkgutil.resolve_name(transport))


def _parse_table_name(name: str) -> tuple[str, str]:
    database, _, table = name.partition(".")
    if not (database and table):
        raise SystemExit(f"{name!r} is not of the form database.table")
    return database, table


def _resolve_target(
    spark: SparkSession, name: str, jdbc_options: str | None
) -> curate.Target:
    """Return a warehouse target, or a JDBC target if an options file is given.

    Credentials are read from a file to keep them out of process lists and shell history.
    """
    if jdbc_options is None:
        return Warehouse(spark, *_parse_table_name(name))
    return DatabaseTable(
        spark, json.loads(Path(jdbc_options).read_text()), *_parse_table_name(name)
    )
