"""Column expressions for the fields of lake records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismolake.schemas import PARTITION_COLUMNS

# Magnitudes outside this range are sentinel values, such as -9.99 for "unknown".
MAGNITUDE_RANGE = (-2.0, 10.0)


def ingest_date() -> Column:
    """Concatenate the three date partition columns into an integer; null if the cast fails."""
    return F.concat(*PARTITION_COLUMNS[:3]).try_cast("int").alias("ingest_date")


def parse_partition_columns(path_column: str = "folder") -> dict[str, Column]:
    """The four partition columns of a folder such as 2026/01/05/03, exactly as written."""
    segments = F.split(path_column, "/")
    return {
        name: F.get(segments, index) for index, name in enumerate(PARTITION_COLUMNS)
    }


def has_event_key() -> Column:
    """Check that both parts of the composite event key, ``net`` and ``code``, are non-null."""
    return F.isnotnull("net") & F.isnotnull("code")


def has_magnitude() -> Column:
    return F.col("mag").between(*MAGNITUDE_RANGE)


def known_magnitude() -> Column:
    """Return ``mag``, replacing sentinel values with null."""
    return F.when(has_magnitude(), F.col("mag"))


def parse_comma_list(text: Column | str) -> Column:
    """Split a list like ``,a,b,`` into distinct, trimmed, non-empty items; empty for null input."""
    items = F.transform(
        F.split(F.coalesce(text, F.lit("")), ","), lambda item: F.trim(item)
    )
    return F.array_distinct(F.array_remove(items, ""))


def extract_region(place: Column | str) -> Column:
    """Extract the lowercase region: '12 km NE of Town, Region' -> 'region'."""
    return F.lower(F.trim(F.substring_index(place, ",", -1)))


def extract_locality(place: Column | str) -> Column:
    """Extract the lowercase locality: '12 km NE of Town, Region' -> 'town, region'."""
    return F.trim(F.element_at(F.split(F.lower(place), " of ", 2), -1))
