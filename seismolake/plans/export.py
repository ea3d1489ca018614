"""Export current events as paginated GeoJSON documents that can be re-ingested."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.functions.geo import coordinates, has_valid_coordinates
from seismolake.functions.json_values import to_json
from seismolake.functions.times import floor_div, utc_day
from seismolake.operators.events import EVENT_KEY, get_latest_reports
from seismolake.operators.ordered import row_number, with_running_aggregates


def export_geojson(records: DataFrame, path: str, page_size: int = 200) -> None:
    """Write one FeatureCollection per line, partitioned by UTC day, with events sorted by time."""
    events = (
        get_latest_reports(records, "geometry_type")
        .select(*EVENT_KEY, "latest.*")
        .select("*", "properties.time", *coordinates("geometry_coordinates"))
        .where(has_valid_coordinates() & F.isnotnull("time"))
        .withColumn("event_day", utc_day(F.col("time")))
    )
    numbered = with_running_aggregates(
        events, ["event_day"], ["time", *EVENT_KEY], event_no=row_number()
    )
    page_no = floor_div(F.col("event_no") - 1, page_size).cast("int").alias("page_no")
    pages = numbered.groupBy("event_day", page_no).agg(
        F.sort_array(F.collect_list(F.struct("event_no", _feature_struct()))).alias(
            "page"
        ),
        F.array(F.min("lon"), F.min("lat"), F.max("lon"), F.max("lat")).alias("bbox"),
        F.max("generated").alias("generated"),
    )
    document = F.struct(
        F.lit("FeatureCollection").alias("type"),
        F.struct("generated", F.size("page").alias("count"), "page_no").alias(
            "metadata"
        ),
        F.col("page.feature").alias("features"),
        "bbox",
    )
    pages.select(to_json(document), "event_day").write.partitionBy("event_day").text(
        path
    )


def _feature_struct() -> Column:
    # A GeoJSON position cannot contain nulls, so truncate it before the first one.
    null_pos = F.array_position(F.transform("geometry_coordinates", F.isnull), True)
    position = F.filter(
        "geometry_coordinates", lambda _, i: (null_pos == 0) | (i + 1 < null_pos)
    )
    geometry = F.struct(
        F.col("geometry_type").alias("type"), position.alias("coordinates")
    )
    return F.struct(
        F.lit("Feature").alias("type"),
        "properties",
        geometry.alias("geometry"),
        F.concat(*EVENT_KEY).alias("id"),
    ).alias("feature")


def describe_export(spark: SparkSession, path: str) -> DataFrame:
    """Return each exported document's feature count, first and last ID, and bounding box."""
    ddl = "metadata STRUCT<page_no: INT>, features ARRAY<STRUCT<id: STRING>>, bbox ARRAY<DOUBLE>"
    sides = ("west", "south", "east", "north")
    return (
        spark.read.schema(f"{ddl}, event_day DATE")
        .json(path, mode="FAILFAST")
        .select(
            "event_day",
            "metadata.page_no",
            F.size("features").cast("bigint").alias("features"),
            F.element_at("features.id", 1).alias("first_id"),
            F.element_at("features.id", -1).alias("last_id"),
            *(F.get("bbox", index).alias(side) for index, side in enumerate(sides)),
        )
    )
