"""Backfill lake gaps: fetch and write only the time ranges that no accepted poll covered."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.analytics.feed_audit import find_gaps
from seismolake.functions.times import HOUR_US
from seismolake.operators import documents
from seismolake.plans.backfill import Prepare, floor_to_feed_hour, plan_requests
from seismolake.plans.ingest import land_and_log, mark_unusable_answers
from seismolake.session import materialize
from seismolake.sources.feed_service import FeedService
from seismolake.sources.journal import Journal

_COVERAGE_COLUMNS = ["feed_id", "window_start", "window_end", "outcome"]
_BACKFILL_LOG_SCHEMA = """
    feed_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, outcome STRING, delivery_id STRING
"""


@dataclass(frozen=True)
class GapBackfill:
    """Backfills gaps in ``lake`` and logs the completed hours under ``path``."""

    spark: SparkSession
    lake: str
    path: str

    @property
    def healed(self) -> Journal:
        return Journal(self.spark, self.path, _BACKFILL_LOG_SCHEMA)

    def run(
        self,
        feeds: DataFrame,
        polls: DataFrame,
        service: FeedService = FeedService(),
        prepare: Prepare = lambda polls: polls,
    ) -> DataFrame:
        """Fetch every hour that overlaps a gap and return the remaining gaps.

        ``polls`` is the poll history, either validated responses or the ingest log. Only events
        whose time falls in a gap are written from an accepted response, since the lake already has
        the rest. A failed hour remains a gap and does not block other hours. A rerun requests only
        the hours that are still missing.
        """
        polls = materialize(polls.select(_COVERAGE_COLUMNS))
        hourly_requests = _plan_hourly_gap_requests(feeds, self._gaps(feeds, polls))
        responses = service.fetch(prepare(hourly_requests), mark_unusable_answers)
        accepted = responses.where(F.col("outcome").isin(*documents.ACCEPTED_OUTCOMES))
        land_and_log(_extract_missing_lines(accepted), self.lake, self.healed, accepted)
        return self._gaps(feeds, polls)

    def _gaps(self, feeds: DataFrame, polls: DataFrame) -> DataFrame:
        return find_gaps(
            feeds, polls.unionByName(self.healed.read().select(_COVERAGE_COLUMNS))
        )


def _plan_hourly_gap_requests(feeds: DataFrame, gaps: DataFrame) -> DataFrame:
    """Plan a request per hour that overlaps a gap, with its ``missing`` ranges in microseconds."""
    hour_aligned = {
        "range_start": floor_to_feed_hour(F.unix_micros("gap_start")),
        "range_end": floor_to_feed_hour(F.unix_micros("gap_end") + (HOUR_US - 1)),
        "window_hours": F.lit(1),
    }
    overlap = F.struct(
        F.unix_micros(F.greatest("gap_start", "window_start")).alias("start"),
        F.unix_micros(F.least("gap_end", "window_end")).alias("end"),
    )
    return (
        plan_requests(
            gaps.join(feeds, "feed_id").withColumns(hour_aligned),
            "gap_start",
            "gap_end",
        )
        .groupBy("feed_id", "window_start", "window_end", "url")
        .agg(F.collect_list(overlap).alias("missing"))
    )


def _extract_missing_lines(responses: DataFrame) -> DataFrame:
    """Return records whose ``time`` is a JSON integer within their response's missing ranges."""
    time = F.try_variant_get("properties", "$.time", "variant")
    time_ms = F.when(F.schema_of_variant(time) == "BIGINT", time.try_cast("bigint"))
    time_us = F.try_multiply(time_ms, F.lit(1000))
    records = documents.flatten(
        documents.parse_documents(responses), "arrival_ts", "missing"
    )
    is_missing = F.exists(
        "missing", lambda gap: (gap.start <= time_us) & (time_us < gap.end)
    )
    return records.where(is_missing).select(
        "arrival_ts", documents.encode_record_line()
    )
