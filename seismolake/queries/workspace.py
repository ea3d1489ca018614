"""An isolated workspace for each query run, and helpers that flatten records for query output."""

import logging
import posixpath
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.functions.json_values import get_number, get_string
from seismolake.functions.sql_text import quote_identifier, quote_literal
from seismolake.operators.columns import computed_once
from seismolake.schemas import FLAT_RECORD
from seismolake.session import new_scratch_path, write_and_read
from seismolake.sources.catalog import create_database
from seismolake.sources.filesystem import qualify_path
from seismolake.sources.lake import append_lines
from seismolake.sources.tables import TABLE_SCHEMAS, read_table, table_path
from seismolake.sources.warehouse import Warehouse, from_json_text

logger = logging.getLogger(__name__)

LAKE_TABLE = "reports"
WAREHOUSE_TABLE = "curated_reports"


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` and, once asked for, a new catalog database."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_scratch_path(spark, "workspace")
        self.lake = self.path("lake")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def model_path(self, output_path: str | None) -> str:
        """Return the path to save a model to, defaulting to a path in the workspace."""
        path = output_path or self.path("model")
        logger.info("Saving the model to %s", path)
        return path

    @cached_property
    def database(self) -> str:
        name = posixpath.basename(self.folder).replace("-", "_")
        create_database(self.spark, name, self.path("database"))
        return name

    def input(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def input_path(self, table: str) -> str:
        return table_path(self.data_dir, table)

    def register_input(self, table: str) -> str:
        """Register an input as an external table in the workspace database and return its name."""
        self.spark.sql(f"""
            CREATE TABLE {quote_identifier(self.database, table)} ({TABLE_SCHEMAS[table]}) USING parquet
            LOCATION {quote_literal(qualify_path(self.spark, self.input_path(table)))}
        """)
        return table

    def store(self, df: DataFrame, name: str) -> DataFrame:
        return write_and_read(df, self.path(name))

    def restore_lake(self) -> str:
        """Rebuild the lake's partitioned files from ``lake_lines`` and return the lake path."""
        append_lines(self.input("lake_lines"), self.lake)
        return self.lake

    def warehouse(self, partition_by_date: bool = False) -> Warehouse:
        return Warehouse(self.spark, self.database, WAREHOUSE_TABLE, partition_by_date)

    def in_process_database(self) -> dict[str, str]:
        """Return JDBC options for a new embedded Derby database (local mode only)."""
        # Derby would otherwise leave a log file in the working directory.
        log_property = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        self.spark.sparkContext.setSystemProperty(*log_property)
        return {
            "url": f"jdbc:derby:{self.path('derby').removeprefix('file:')};create=true"
        }

    def old_warehouse_rows(self) -> DataFrame:
        return from_json_text(self.input("warehouse_rows"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each ingested JSON ``line`` and add the five flat record fields as columns."""
    decoded = computed_once(
        lines, record=F.from_json("line", FLAT_RECORD, {"mode": "FAILFAST"})
    )
    return decoded.select(*lines.columns, "record.*")


def position_columns() -> list[Column]:
    """Extract ``lon``, ``lat``, ``depth`` and ``bbox_west`` from array or VARIANT columns."""
    elements = {
        "lon": ("geometry_coordinates", 0),
        "lat": ("geometry_coordinates", 1),
        "depth": ("geometry_coordinates", 2),
        "bbox_west": ("bbox", 0),
    }
    return [
        F.get(F.col(array_col).try_cast("array<double>"), index).alias(name)
        for name, (array_col, index) in elements.items()
    ]


def record_summary_columns() -> list[Column]:
    """Return the scalar columns that summarize a flat record."""
    properties = F.col("properties")
    return [
        F.col("generated"),
        F.col("geometry_type"),
        get_string(properties, "$.code").alias("code"),
        get_number(properties, "$.mag").alias("mag"),
        *position_columns(),
    ]
