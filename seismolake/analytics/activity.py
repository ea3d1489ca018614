"""Seismic activity aggregations over current events."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismolake.functions.geo import has_valid_coordinates, grid_cell
from seismolake.functions.records import (
    has_magnitude,
    known_magnitude,
    parse_comma_list,
    extract_region,
)
from seismolake.functions.times import HOUR_MS, floor_div, utc_day
from seismolake.operators.events import EVENT_KEY, get_current_events
from seismolake.operators.ordered import (
    max_before,
    row_number,
    running_sum,
    with_running_aggregates,
)
from seismolake.session import materialize


def activity_rollup(records: DataFrame) -> DataFrame:
    """Aggregate counts and magnitudes by day, network and event type, with subtotals.

    ``grain`` is the number of grouping columns and distinguishes a subtotal from a null event type.
    Subtotals are rolled up from the finest grain, so events are aggregated only once.
    """
    group_cols = ("event_day", "net", "event_type")
    base_aggregates = (
        get_current_events(records, "time", "type", "mag")
        .where(F.isnotnull("time"))
        .withColumns({"event_day": utc_day(F.col("time")), "event_type": F.col("type")})
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("events"),
            F.count(known_magnitude()).alias("with_mag"),
            F.sum(known_magnitude()).alias("mag_sum"),
            F.max(known_magnitude()).alias("max_mag"),
        )
    )
    totals = base_aggregates.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("grain"),
        F.sum("events").alias("events"),
        F.sum("with_mag").alias("with_mag"),
        F.try_divide(F.sum("mag_sum"), F.sum("with_mag")).alias("mean_mag"),
        F.max("max_mag").alias("max_mag"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def strongest_by_region(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` events by magnitude for each region parsed from ``place``."""
    events = materialize(
        get_current_events(records, "mag", "place", "time")
        .withColumn("region", extract_region("place"))
        .where(has_magnitude() & (F.col("region") != ""))
        .drop("place")
    )
    region_counts = events.groupBy("region").agg(F.count("*").alias("region_events"))
    # Spark also applies the rank limit before the shuffle, so each task emits few rows per region.
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.desc("mag"), *EVENT_KEY)
    )
    return (
        events.select("region", rank.alias("rank_no"), *EVENT_KEY, "mag", "time")
        .where(F.col("rank_no") <= top_n)
        .withColumnRenamed("time", "event_time")
        .join(region_counts, "region")
    )


def activity_grid(
    records: DataFrame, cell_degrees: Sequence[float] = (8.0, 2.0, 0.5)
) -> DataFrame:
    """Aggregate events by grid cell, with one ``zoom`` level per cell size."""
    cells = F.array(
        *(
            F.struct(F.lit(zoom).alias("zoom"), *grid_cell(degrees))
            for zoom, degrees in enumerate(cell_degrees)
        )
    )
    return (
        get_current_events(records, "mag", "lon", "lat", "depth")
        .where(has_valid_coordinates())
        .select("mag", "depth", F.inline(cells))
        .groupBy("zoom", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("events"),
            F.max(known_magnitude()).alias("max_mag"),
            F.avg("depth").alias("mean_depth"),
        )
    )


def product_coverage_by_network(records: DataFrame) -> DataFrame:
    """Compute the share of each network's events that list each product in ``types``."""
    # Append an empty-string sentinel, never a real product name, to count each network's total.
    product = F.explode(F.array_append(parse_comma_list("types"), ""))
    counts = (
        get_current_events(records, "types")
        .select("net", product.alias("product"))
        .groupBy("net", "product")
        .agg(F.count("*").alias("events"))
    )
    totals = counts.where(F.col("product") == "").select(
        "net", F.col("events").alias("net_events")
    )
    return (
        counts.where(F.col("product") != "")
        .join(totals, "net")
        .withColumn("share", F.col("events") / F.col("net_events"))
    )


def magnitude_frequency(records: DataFrame) -> DataFrame:
    """Count earthquakes per network and 0.1-magnitude bin, with the b-value at each bin's cutoff.

    The b-value is the maximum-likelihood estimate of Aki (1965), corrected for binning.
    The modal bin marks the magnitude of completeness of the network's catalogue.
    """
    mag_bin = F.col("mag_bin")
    bins = (
        get_current_events(records, "mag", "type")
        .where((F.col("type") == "earthquake") & has_magnitude())
        .groupBy("net", F.floor(F.col("mag") * 10 + 0.5).cast("int").alias("mag_bin"))
        .agg(F.count("*").alias("events"))
    )
    # Each window partition holds one network's bins, so it has at most 121 rows.
    net_window = Window.partitionBy("net")
    cumulative_window = net_window.orderBy(mag_bin.desc())
    cumulative_count = F.sum("events").over(cumulative_window)
    mean_bin = (
        F.sum(F.col("events") * mag_bin).over(cumulative_window) / cumulative_count
    )
    return bins.select(
        "*",
        cumulative_count.alias("at_least"),
        (10 / (math.log(10) * (mean_bin - mag_bin + 0.5))).alias("b_value"),
        (F.row_number().over(net_window.orderBy(F.desc("events"), mag_bin)) == 1).alias(
            "is_peak"
        ),
    )


def moment_release(records: DataFrame) -> DataFrame:
    """Compute cumulative seismic moment and inter-event times per network, in event time order."""
    events = (
        get_current_events(records, "time", "mag")
        .where(F.isnotnull("time") & has_magnitude())
        .select(
            *EVENT_KEY,
            F.col("time").alias("event_time"),
            F.pow(10.0, F.col("mag") * 1.5 + 9.1).alias("moment"),
        )
    )
    return with_running_aggregates(
        events,
        ["net"],
        ["event_time", "code"],
        event_no=row_number(),
        total_moment=running_sum(F.col("moment")),
        previous_time=max_before(F.col("event_time")),
    ).select(
        *EVENT_KEY,
        *("event_time", "event_no", "moment", "total_moment"),
        (F.col("event_time") - F.col("previous_time")).alias("wait_ms"),
    )


def rate_anomalies(
    records: DataFrame, baseline_hours: int = 24, factor: int = 5, min_events: int = 3
) -> DataFrame:
    """Find hours when a one-degree cell's event count exceeds ``factor`` times its trailing mean."""
    hourly_counts = (
        get_current_events(records, "time", "lon", "lat")
        .where(has_valid_coordinates() & F.isnotnull("time"))
        .groupBy(*grid_cell(), floor_div(F.col("time"), HOUR_MS).alias("hour"))
        .agg(F.count("*").alias("events"))
    )
    # Each window partition has one row per hour, regardless of the cell's event count.
    cell_window = Window.partitionBy("cell_x", "cell_y").orderBy("hour")
    baseline_count = F.sum("events").over(cell_window.rangeBetween(-baseline_hours, -1))
    counts_with_baseline = hourly_counts.select(
        "cell_x",
        "cell_y",
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"),
        "events",
        F.coalesce(baseline_count, F.lit(0)).alias("previous_events"),
    )
    n_events = F.col("events")
    return counts_with_baseline.where(
        (n_events >= min_events)
        & (n_events * baseline_hours > F.col("previous_events") * factor)
    )
