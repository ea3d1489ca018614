"""Parquet tables stored as a log of numbered, immutable entries.

A stream may deliver the same batch to its sink twice, and a job may fail mid-write. To make writes
idempotent and atomic, each batch goes to its own folder, which is committed only once Spark writes
its success marker. Write cost scales with the changed rows, and files are never modified in place.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from seismolake.session import SHREDDING_SETTING, session_settings
from seismolake.sources.filesystem import glob_paths
from seismolake.sources.tables import empty_table

# Every 16th entry compacts the previous 15, every 256th the previous 255, and so on. Folders to
# read and rewrites per row both grow logarithmically with the number of entries.
FOLD_FACTOR = 16
# Entries use a two-level folder layout, so finding the latest one never needs a large listing.
_ENTRIES_PER_DIRECTORY = 512


def find_committed_write(spark: SparkSession, slot: str) -> str | None:
    """Return the folder of the committed write under ``slot``, or None if there is none."""
    markers = glob_paths(spark, slot, "*/_SUCCESS")
    return posixpath.dirname(markers[0]) if markers else None


def write_once(spark: SparkSession, writer: DataFrameWriter, slot: str) -> str:
    """Write unless ``slot`` already contains a committed write, and return the committed folder."""
    folder = find_committed_write(spark, slot)
    if folder is None:
        folder = f"{slot}/{uuid.uuid4().hex}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            folder
        )
    return folder


@dataclass(frozen=True)
class Journal:
    """A single-writer table stored as entries numbered from 0.

    Without a ``key``, the table is append-only. With one, later entries upsert or delete rows by
    key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()

    def next_entry(self) -> int:
        """Return the next entry number, which equals the number of committed entries."""
        for parent_path in reversed(glob_paths(self.spark, self.path, "[0-9]*")):
            for entry_path in reversed(glob_paths(self.spark, parent_path, "[0-9]*")):
                if find_committed_write(self.spark, entry_path):
                    return int(posixpath.basename(entry_path)) + 1
        return 0

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just ``before`` the given entry.

        ``key_filter`` filters on key columns before the shuffle that selects the latest row per
        key, so looking up a few keys does not shuffle the whole table.
        """
        folders = self._folders(0, self.next_entry() if before is None else before)
        changes = self._changes(folders)
        if key_filter:
            changes = key_filter(changes)
        if len(folders) > 1:
            changes = self._last_per_key(changes)
        return changes.where(~F.col("_removed")).drop("_entry", "_removed")

    def last_added(self) -> DataFrame:
        """Return the rows inserted or updated by the latest entry."""
        num_entries = self.next_entry()
        changes = self._changes(self._folders(max(num_entries - 1, 0), num_entries))
        added_rows = changes.where(
            (F.col("_entry") == num_entries - 1) & ~F.col("_removed")
        )
        return added_rows.drop("_entry", "_removed")

    def commit(self, df: DataFrame, entry: int | None = None) -> bool:
        """Atomically append or upsert ``df``, which must have at most one row per key.

        Extra columns are dropped. Recommitting the latest entry is a no-op and returns False.
        """
        return self._write(df.withColumn("_removed", F.lit(False)), entry)

    def revise(self, old: DataFrame, new: DataFrame, entry: int | None = None) -> bool:
        """Commit the diff from the stored rows ``old`` to ``new``, including deletes."""
        values = F.struct(*old.drop(*self.key).columns)
        versions = old.select(*self.key, values.alias("_old")).unionByName(
            new.select(*self.key, values.alias("_new")), allowMissingColumns=True
        )
        diff = (
            versions.groupBy(*self.key)
            .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
            .where(~F.equal_null("_old", "_new"))
        )
        changes = diff.select(*self.key, "_new.*", F.isnull("_new").alias("_removed"))
        return self._write(changes, entry)

    def superseded(self) -> list[str]:
        """Return the folders that were compacted into a later entry and can be expired."""
        num_entries = self.next_entry()
        active_entries = _covering_entries(0, num_entries)
        entry_paths = {
            int(posixpath.basename(p)): p
            for p in glob_paths(self.spark, self.path, "*/[0-9]*")
        }
        return [
            path
            for entry, path in entry_paths.items()
            if entry < num_entries and entry not in active_entries
        ]

    def _write(self, changes: DataFrame, entry: int | None) -> bool:
        expected_entry = self.next_entry()
        if entry == expected_entry - 1:
            return False
        if entry not in (None, expected_entry):
            raise ValueError(
                f"{self.path} expects entry {expected_entry}, not {entry}: "
                "the table and the saved progress belong to different runs"
            )
        folders_to_compact = self._folders(
            expected_entry + 1 - _entry_span(expected_entry), expected_entry
        )
        prior_changes = self._changes(folders_to_compact)
        changes = changes.withColumn("_entry", F.lit(expected_entry)).select(
            *(
                F.col(column.name).cast(column.dataType)
                for column in prior_changes.schema
            )
        )
        if folders_to_compact:
            changes = self._last_per_key(changes.unionByName(prior_changes)).hint(
                "rebalance"
            )
        # VARIANT values are always read in full, so shredding them has no benefit.
        with session_settings(changes.sparkSession, {SHREDDING_SETTING: "false"}):
            write_once(
                self.spark, changes.write.format("parquet"), self._slot(expected_entry)
            )
        return True

    def _slot(self, entry: int) -> str:
        return f"{self.path}/{entry // _ENTRIES_PER_DIRECTORY:08d}/{entry:010d}"

    def _folders(self, start: int, stop: int) -> list[str]:
        folders = [
            find_committed_write(self.spark, self._slot(n))
            for n in _covering_entries(start, stop)
        ]
        if None in folders:
            raise FileNotFoundError(
                f"{self.path} lacks one of its first {stop} entries"
            )
        return folders

    def _changes(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, _entry BIGINT, _removed BOOLEAN"
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _last_per_key(self, changes: DataFrame) -> DataFrame:
        if not self.key:
            return changes
        # One aggregate per column allows column pruning, so only selected columns are shuffled.
        latest_values = (
            F.max_by(name, "_entry").alias(name)
            for name in changes.drop(*self.key).columns
        )
        return changes.groupBy(*self.key).agg(*latest_values).select(changes.columns)


def _entry_span(entry: int) -> int:
    """Return the number of entries compacted into ``entry``, including itself."""
    span = 1
    while (entry + 1) % (span * FOLD_FACTOR) == 0:
        span *= FOLD_FACTOR
    return span


def _covering_entries(start: int, stop: int) -> list[int]:
    """Return the minimal list of entries that covers entries ``start`` to ``stop - 1``."""
    entries = []
    while stop > start:
        entries.append(stop - 1)
        stop -= _entry_span(stop - 1)
    return entries
