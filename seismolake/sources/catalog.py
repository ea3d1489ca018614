"""Catalog registration and partition management for the lake.

Each lake has two catalog objects. ``<table>_lines`` is an external text table with one partition
per directory. ``<table>`` is a view that parses those lines with the crawled schema. As a result,
all partitions share one schema that a single statement can replace, and a line counts as a record
only if it is exactly one JSON object. Spark's JSON reader would also accept arrays and lines with
trailing text.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seismolake.functions.sql_text import (
    NO_SUBSTITUTION,
    quote_identifier,
    quote_literal,
)
from seismolake.operators.json_schema import record_sql
from seismolake.schemas import PARTITION_COLUMNS
from seismolake.session import session_settings
from seismolake.sources.filesystem import qualify_path

_PARTITIONS_PER_STATEMENT = 500


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at ``location`` or the catalog's default location."""
    location_clause = (
        f"LOCATION {quote_literal(qualify_path(spark, location))}" if location else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}"
    )


def lines_table_name(database: str, table: str) -> str:
    """Return the qualified name of the text table that backs a crawled table."""
    return quote_identifier(database, f"{table}_lines")


@dataclass(frozen=True)
class LakeTable:
    """The catalog entry for the lake at ``location``. Its methods never modify the data files."""

    spark: SparkSession
    location: str
    database: str
    table: str

    @property
    def name(self) -> str:
        return quote_identifier(self.database, self.table)

    @property
    def lines_name(self) -> str:
        return lines_table_name(self.database, self.table)

    def create(self) -> None:
        """Create the external table if it does not exist, without registering partitions."""
        create_database(self.spark, self.database)
        partition_ddl = ", ".join(f"{column} STRING" for column in PARTITION_COLUMNS)
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.lines_name} (line STRING) USING text
            PARTITIONED BY ({partition_ddl})
            LOCATION {quote_literal(qualify_path(self.spark, self.location))}
        """)

    def lines(self) -> DataFrame:
        return self.spark.table(self.lines_name)

    def records(self) -> DataFrame:
        return self.spark.table(self.name)

    def refresh(self) -> None:
        """Invalidate cached file listings so that new files in registered partitions are read."""
        self.spark.catalog.refreshTable(self.lines_name)

    def folders(self) -> set[str]:
        """Return the registered partition paths: one per hour, regardless of data volume."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.lines_name}").collect()
        return {
            "/".join(
                unquote(segment.split("=", 1)[1])
                for segment in row.partition.split("/")
            )
            for row in partitions
        }

    def add_folders(self, folders: Iterable[str]) -> None:
        root = qualify_path(self.spark, self.location)
        for batch in batched(sorted(folders), _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(
                f"{_partition_spec(folder)} LOCATION {quote_literal(f'{root}/{folder}')}"
                for folder in batch
            )
            self.spark.sql(f"ALTER TABLE {self.lines_name} ADD IF NOT EXISTS {clauses}")

    def drop_folders(self, folders: Iterable[str]) -> None:
        for batch in batched(sorted(folders), _PARTITIONS_PER_STATEMENT):
            clauses = ", ".join(map(_partition_spec, batch))
            self.spark.sql(f"ALTER TABLE {self.lines_name} DROP IF EXISTS {clauses}")

    def set_schema(self, schema: StructType) -> None:
        """Replace the view to apply ``schema`` to all partitions. Missing fields read as null."""
        record_expr, columns = record_sql(schema)
        statement = f"""
            CREATE OR REPLACE VIEW {self.name} AS
            SELECT {", ".join(columns)}
            FROM {self.lines_name} LATERAL VIEW explode(array({record_expr})) parsed AS record
            WHERE record IS NOT NULL
        """
        with session_settings(self.spark, NO_SUBSTITUTION):
            self.spark.sql(statement)


def _partition_spec(folder: str) -> str:
    pairs = zip(PARTITION_COLUMNS, folder.split("/"), strict=True)
    return f"PARTITION ({', '.join(f'{name} = {quote_literal(value)}' for name, value in pairs)})"
