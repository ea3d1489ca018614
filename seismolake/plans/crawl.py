"""Crawl a lake and sync its catalog table with its files."""

import logging
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seismolake.operators.json_schema import Inference, infer_schema
from seismolake.session import session_settings
from seismolake.sources.catalog import LakeTable
from seismolake.sources.lake import list_files

logger = logging.getLogger(__name__)

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class PartitionChanges(NamedTuple):
    added: set[str]
    dropped: set[str]
    kept: set[str]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per partition ``folder``, with its ``outcome``."""
        rows = [
            {"folder": folder, "outcome": outcome}
            for outcome, folders in self._asdict().items()
            for folder in folders
        ]
        schema = pa.schema({"folder": pa.string(), "outcome": pa.string()})
        return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


class CrawlResult(NamedTuple):
    table: LakeTable
    folders: PartitionChanges
    schema: StructType
    skipped_lines: int
    too_large_lines: int


def crawl(
    spark: SparkSession, lake_path: str, database: str, table: str
) -> CrawlResult:
    """Register or update ``database.table`` from all files in the lake.

    Curation reads the partitions registered here, so it must run after a crawl. Lines that the
    table skips are counted; use ``line_check`` to identify them and the reason.
    """
    lake_table = LakeTable(spark, lake_path, database, table)
    lake_table.create()
    return CrawlResult(
        lake_table, sync_partitions(lake_table), *sync_schema(lake_table)
    )


def sync_partitions(table: LakeTable) -> PartitionChanges:
    """Add and drop partitions to match the non-empty folders. There is one folder name per hour."""
    folders = list_files(table.spark, table.location).select("folder").distinct()
    present = {row.folder for row in folders.collect()}
    registered = table.folders()
    changes = PartitionChanges(
        present - registered, registered - present, present & registered
    )
    table.add_folders(changes.added)
    table.drop_folders(changes.dropped)
    table.refresh()
    return changes


def sync_schema(table: LakeTable) -> Inference:
    """Infer a single schema across all partitions and apply it to the table."""
    # By default, Spark lists files with one task per partition, and most of those tasks are tiny.
    parallelism = str(table.spark.sparkContext.defaultParallelism)
    with session_settings(table.spark, {_LISTING_PARALLELISM_SETTING: parallelism}):
        inference = infer_schema(table.lines())
    if inference.too_large_lines:
        logger.warning(
            "%s has %d lines too large to read", table.name, inference.too_large_lines
        )
    table.set_schema(inference.schema)
    return inference
