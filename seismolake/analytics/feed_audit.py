"""Audits of feed polling coverage and of document contents against their declared metadata."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions.json_values import get_integer, get_string
from seismolake.operators.documents import (
    ACCEPTED_OUTCOMES,
    WELL_FORMED_OUTCOMES,
    validate_documents,
    extract_coordinates,
)
from seismolake.operators.ordered import max_before, with_running_aggregates
from seismolake.session import materialize

_BBOX_DIMENSIONS = 3


def find_gaps(feeds: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the intervals in each feed's time range that no accepted poll covers.

    ``polls`` holds validated responses or the ingest log, with feed id, window and ``outcome``.
    """
    ranges = feeds.select("feed_id", "range_start", "range_end").where(
        "range_end > range_start"
    )
    covered = (
        polls.where(F.col("outcome").isin(*ACCEPTED_OUTCOMES))
        .join(ranges, "feed_id")
        .select(
            "feed_id",
            F.greatest("window_start", "range_start").alias("start"),
            F.least("window_end", "range_end").alias("end"),
        )
        .where(F.col("start") < F.col("end"))
    )
    # Add a zero-length window at each range boundary to detect leading and trailing gaps.
    bounds = ranges.select(
        "feed_id", F.explode(F.array("range_start", "range_end")).alias("start")
    )
    windows = covered.unionByName(bounds.withColumn("end", F.col("start"))).distinct()
    return (
        with_running_aggregates(
            windows, ["feed_id"], ["start", "end"], gap_start=max_before(F.col("end"))
        )
        .where(F.col("start") > F.col("gap_start"))
        .select("feed_id", "gap_start", F.col("start").alias("gap_end"))
    )


def feed_reliability(feeds: DataFrame, polls: DataFrame) -> DataFrame:
    """Count each feed's polls, failures by type, records and gaps, and compute its ``coverage``."""
    polls = materialize(
        polls.select("feed_id", "window_start", "window_end", "outcome", "submitted")
    )
    outcome = F.col("outcome")
    counts = polls.groupBy("feed_id").agg(
        F.count("*").alias("polls"),
        F.count_if(outcome == "http_error").alias("http_errors"),
        F.count_if(~outcome.isin("http_error", *ACCEPTED_OUTCOMES)).alias(
            "bad_documents"
        ),
        F.sum("submitted").alias("records"),
    )
    gap_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    gap_stats = (
        find_gaps(feeds, polls)
        .groupBy("feed_id")
        .agg(F.count("*").alias("gaps"), F.sum(gap_us).alias("missed_us"))
    )
    range_us = F.unix_micros("range_end") - F.unix_micros("range_start")
    coverage = F.when(range_us > 0, 1 - F.col("missed_us") / range_us).alias("coverage")
    joined = feeds.join(counts, "feed_id", "left").join(gap_stats, "feed_id", "left")
    return joined.fillna(0).select(*counts.columns, "gaps", coverage)


def audit_documents(responses: DataFrame) -> DataFrame:
    """Extract typed metadata from well-formed documents and check the declared count and bbox."""
    document = F.col("document")
    declared_count = get_integer(document, "$.metadata.count")
    feature_count = F.size("features").cast("bigint")
    outside_count = F.size(F.filter("features", _is_outside_bbox)).cast("bigint")
    return (
        validate_documents(responses)
        .where(F.col("outcome").isin(*WELL_FORMED_OUTCOMES))
        .select(
            "poll_id",
            "generated",
            get_integer(document, "$.metadata.status").alias("declared_status"),
            declared_count.alias("declared_count"),
            get_string(document, "$.metadata.api").alias("api"),
            feature_count.alias("features"),
            (declared_count == feature_count).alias("count_matches"),
            F.when(F.size("bbox") == 2 * _BBOX_DIMENSIONS, outside_count).alias(
                "outside_bbox"
            ),
        )
    )


def _is_outside_bbox(feature: Column) -> Column:
    position = extract_coordinates(feature)
    out_of_bounds = (
        ~F.get(position, axis).between(
            F.get("bbox", axis), F.get("bbox", axis + _BBOX_DIMENSIONS)
        )
        for axis in range(_BBOX_DIMENSIONS)
    )
    return reduce(or_, out_of_bounds)
