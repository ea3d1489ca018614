"""Recover valid features from documents that were rejected because of an invalid feature."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.functions.times import hour_partition_path
from seismolake.operators import documents
from seismolake.operators.columns import computed_once
from seismolake.plans.ingest import FAULTS_COLUMN_DDL
from seismolake.sources.journal import Journal
from seismolake.sources.lake import append_lines

_JOURNAL_SCHEMA = f"""
    poll_id BIGINT, pos INT, bad_features BIGINT, delivery_id STRING, folder STRING, line STRING,
    feature STRING, {FAULTS_COLUMN_DDL}
"""


@dataclass(frozen=True)
class QuarantineRecovery:
    """Recovers valid features into ``lake`` and journals every processed feature at ``path``."""

    spark: SparkSession
    lake: str
    path: str

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.path, _JOURNAL_SCHEMA)

    def run(self, responses: DataFrame) -> None:
        """Append the valid features to their original arrival-hour partitions.

        ``responses`` is typically the ingest quarantine. Recovery is idempotent per poll, and each
        run first completes the previous one if it was interrupted.
        """
        self._land_last_entry()
        rejected = (
            documents.validate_documents(
                responses.join(self._journal.read(), "poll_id", "left_anti")
            )
            .where((F.col("outcome") == "bad_feature") & F.isnotnull("generated"))
            .transform(computed_once, bad_features=documents.count_invalid_features())
        )
        records = (
            rejected.select(
                *("poll_id", "arrival_ts", "bad_features", "generated", "bbox"),
                F.posexplode("features").alias("pos", "feature"),
            )
            .transform(documents.with_feature_faults)
            .withColumns(documents.extract_record_fields(F.col("feature")))
        )
        is_valid = F.size("faults") == 0
        journal_cols = {
            "delivery_id": F.lit(f"salvage-{uuid.uuid4().hex}"),
            "folder": hour_partition_path(F.col("arrival_ts")),
            "line": F.when(is_valid, documents.encode_record_line()),
            "feature": F.when(~is_valid, F.to_json("feature")),
        }
        self._journal.commit(records.withColumns(journal_cols))
        self._land_last_entry()

    def recovered(self) -> DataFrame:
        """Return each recovered ``line`` with its poll, position and partition folder."""
        valid_df = self._journal.read().where(F.isnotnull("line"))
        return valid_df.select("poll_id", "pos", "bad_features", "folder", "line")

    def quarantined(self) -> DataFrame:
        """Return each invalid ``feature`` as JSON with its poll, position and validation errors."""
        invalid_df = self._journal.read().where(F.isnull("line"))
        return invalid_df.select("poll_id", "pos", "faults", "feature")

    def _land_last_entry(self) -> None:
        lines = self._journal.last_added().where(F.isnotnull("line"))
        if first_row := lines.select("delivery_id").first():
            append_lines(lines, self.lake, first_row.delivery_id)
