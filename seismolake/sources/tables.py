"""Plain Parquet tables, always read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seismolake import schemas
from seismolake.sources.filesystem import exists

TABLE_SCHEMAS = {
    "feeds": schemas.FEEDS,
    "feed_responses": schemas.FEED_RESPONSES,
    "fetch_faults": schemas.FETCH_FAULTS,
    "outbox_lines": schemas.OUTBOX_LINES,
    "put_faults": schemas.PUT_FAULTS,
    "lake_lines": schemas.LAKE_LINES,
    "catalog_partitions": schemas.CATALOG_PARTITIONS,
    "catalog_columns": schemas.CATALOG_COLUMNS,
    "lake_records": schemas.LAKE_RECORDS,
    "warehouse_rows": schemas.WAREHOUSE_ROWS,
    "run_events": schemas.RUN_EVENTS,
    "hourly_answers": schemas.HOURLY_ANSWERS,
    "publish_faults": schemas.PUBLISH_FAULTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins against it are optimized away."""
    return spark.createDataFrame([], schema).where("false")


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing, as before a job's first run."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)
