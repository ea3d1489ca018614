"""Lake data quality: schema drift, duplicates, invalid values and warehouse reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.geo import coordinates, has_valid_coordinates
from seismolake.functions.json_values import json_kind, parse_json
from seismolake.functions.records import has_magnitude, ingest_date
from seismolake.operators.columns import join_null_safe
from seismolake.operators.curation import curate
from seismolake.operators.events import EVENT_KEY, extract_warehouse_reports
from seismolake.schemas import PARTITION_COLUMNS, RECORD_COLUMNS


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report when each combination of property key and JSON type was first and last written."""
    properties = parse_json("line", "struct<properties: map<string, variant>>")[
        "properties"
    ]
    return (
        lines.select(
            "folder", "written_ts", F.explode(properties).alias("property", "value")
        )
        .groupBy("property", json_kind(F.col("value")).alias("kind"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("folder").alias("folders"),
            F.min("written_ts").alias("first_written"),
            F.max("written_ts").alias("last_written"),
        )
    )


def curation_counts(records: DataFrame) -> DataFrame:
    """Count source, removed and curated rows, and remaining duplicates, per ingest date."""
    dated_records = records.withColumn("ingest_date", ingest_date())
    # A record's partition set is bounded by the hours in one date. Collecting it with the count
    # gives both within- and cross-partition duplicates in a single shuffle of the wide rows.
    partition_count = F.size(F.collect_set(F.struct(*PARTITION_COLUMNS)))
    row_counts = (
        dated_records.groupBy("ingest_date", *RECORD_COLUMNS)
        .agg(F.count("*").alias("copies"), partition_count.alias("folders"))
        .groupBy("ingest_date")
        .agg(
            F.sum("copies").alias("source_rows"),
            F.sum("folders").alias("curated_rows"),
            F.sum(F.col("copies") - F.col("folders")).alias("removed_rows"),
            F.sum(F.col("folders") - 1).alias("surviving_copies"),
        )
    )
    key_counts = (
        dated_records.select(
            "ingest_date", "generated", "properties.net", "properties.code"
        )
        .groupBy("ingest_date")
        .agg(
            F.count_distinct("generated").alias("polls"),
            F.count_distinct(*EVENT_KEY).alias("events"),
        )
    )
    return join_null_safe(row_counts, key_counts, ["ingest_date"], "inner")


def record_quality(records: DataFrame) -> DataFrame:
    """Count records per network with each data quality issue that validation does not reject."""
    issue_conditions = {
        "no_code": F.isnull("code"),
        "no_time": F.isnull("time"),
        "future_time": F.col("time") > F.col("generated"),
        "no_mag": F.isnull("mag"),
        "odd_mag": ~has_magnitude(),
        "bad_position": ~has_valid_coordinates().eqNullSafe(True),
        "none_text": F.array_contains(F.array("tz", "mmi", "alert"), "None"),
    }
    return (
        records.select(
            "generated", "properties.*", *coordinates("geometry_coordinates")
        )
        .groupBy("net")
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )


def reconcile(records: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count the rows that a full refresh would retain, insert and delete, per ingest date.

    Rows are compared as multisets of signatures by counting both sides in one aggregation.
    """
    fields = (*EVENT_KEY, "updated", "mag")
    curated = curate(records).select(
        "ingest_date", "generated", *(f"properties.{name}" for name in fields)
    )
    warehouse_reports = extract_warehouse_reports(warehouse).select(curated.columns)
    matched_count = F.least("in_lake", "in_warehouse")
    return (
        curated.withColumn("is_lake", F.lit(True))
        .unionByName(warehouse_reports.withColumn("is_lake", F.lit(False)))
        .groupBy(*curated.columns)
        .agg(
            F.count_if("is_lake").alias("in_lake"),
            F.count_if(~F.col("is_lake")).alias("in_warehouse"),
        )
        .groupBy("ingest_date")
        .agg(
            F.sum(matched_count).alias("matched_rows"),
            F.sum(F.col("in_lake") - matched_count).alias("only_lake"),
            F.sum(F.col("in_warehouse") - matched_count).alias("only_warehouse"),
        )
    )
