"""Deduplicate event reports to get the current state of each event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions.geo import AXES, cartesian, coordinates, has_valid_coordinates
from seismolake.functions.json_values import get_integer, get_number, get_string
from seismolake.functions.records import has_event_key

EVENT_KEY = ["net", "code"]
# Spark sorts by a prefix of the first column, so put the higher-cardinality column first.
_GROUP_BY_COLUMNS = EVENT_KEY[::-1]


def extract_event_reports(records: DataFrame) -> DataFrame:
    """Return lake records that have an event key, with properties and coordinates flattened."""
    flattened = records.select(
        "*", "properties.*", *coordinates("geometry_coordinates")
    )
    return flattened.where(has_event_key())


def extract_warehouse_reports(df: DataFrame) -> DataFrame:
    """Add the event key, ``updated`` and ``mag`` to warehouse rows by parsing ``properties``."""
    properties = F.col("properties")
    return df.withColumns(
        {
            "net": get_string(properties, "$.net"),
            "code": get_string(properties, "$.code"),
            "updated": get_integer(properties, "$.updated"),
            "mag": get_number(properties, "$.mag"),
        }
    )


def report_sort_key(*payload_cols: str) -> Column:
    """Build a struct that sorts an event's reports from oldest to newest revision, nulls first.

    ``updated`` takes precedence over ``generated``, so polling a stale revision again does not make
    it the latest. Ties are broken by content, which makes the result independent of row order.
    """
    return F.struct(
        "updated", "generated", "properties", "geometry_coordinates", *payload_cols
    )


def unpack_report(report_col: str) -> list[Column]:
    """Flatten a :func:`report_sort_key` struct into properties, ``generated`` and coordinates."""
    return [
        F.col(f"{report_col}.properties.*"),
        F.col(f"{report_col}.generated"),
        *coordinates(f"{report_col}.geometry_coordinates"),
    ]


def get_latest_reports(records: DataFrame, *payload_cols: str) -> DataFrame:
    """Return each event's full ``latest`` report, ``reports`` count and ``first_generated``.

    Uses an aggregate rather than a window, so partial aggregation reduces an event that appears in
    every poll to one row per task before the shuffle.
    """
    return (
        extract_event_reports(records)
        .groupBy(*_GROUP_BY_COLUMNS)
        .agg(
            F.max(report_sort_key(*payload_cols)).alias("latest"),
            F.count("*").alias("reports"),
            F.min("generated").alias("first_generated"),
        )
    )


def get_current_events(records: DataFrame, *fields: str) -> DataFrame:
    """Return the key and the requested properties or coordinates of each event's latest report."""
    property_names = records.schema["properties"].dataType.names
    if not set(fields) <= set(property_names):
        return (
            get_latest_reports(records)
            .select(unpack_report("latest"))
            .select(*EVENT_KEY, *fields)
        )
    # Prune the properties after the last requested one: they only break ties between reports that
    # already agree on every requested field.
    sort_fields = property_names[
        : max(map(property_names.index, fields), default=0) + 1
    ]
    sort_key = F.struct(
        "updated", "generated", F.struct(*sort_fields).alias("properties")
    )
    latest = (
        extract_event_reports(records)
        .groupBy(*_GROUP_BY_COLUMNS)
        .agg(F.max(sort_key).alias("latest"))
    )
    return latest.select(*EVENT_KEY, *(f"latest.properties.{name}" for name in fields))


def get_located_events(records: DataFrame) -> DataFrame:
    """Return current events with valid coordinates and a non-null time.

    The output columns are the event key, ``time``, ``mag``, ``x``, ``y`` and ``z``.
    """
    return (
        get_current_events(records, "time", "mag", "lon", "lat")
        .where(has_valid_coordinates() & F.isnotnull("time"))
        .withColumns(cartesian())
        .select(*EVENT_KEY, "time", "mag", *AXES)
    )
