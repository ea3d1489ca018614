"""Upsert new reports into a persistent table of current events."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.functions.json_values import to_json
from seismolake.functions.records import has_event_key
from seismolake.operators.events import EVENT_KEY
from seismolake.session import materialize
from seismolake.sources.journal import Journal

_REPORT_SCHEMA = """
    net STRING, code STRING, updated BIGINT, generated BIGINT, mag DOUBLE,
    properties VARIANT, geometry_coordinates VARIANT
"""
# An event's reports are ordered by these columns; the highest version is the latest.
_VERSION_COLUMNS = ("updated", "generated", "mag")
_CONTENT_COLUMNS = ("properties", "geometry_coordinates")


def prepare_lake_reports(records: DataFrame) -> DataFrame:
    """Convert lake records to the schema that :meth:`EventTable.merge` expects."""
    return records.select(
        *(f"properties.{name}" for name in (*EVENT_KEY, "updated", "mag")),
        "generated",
        *(F.to_variant_object(name).alias(name) for name in _CONTENT_COLUMNS),
        _fingerprint(),
    )


def _fingerprint() -> Column:
    """Hash a report's content. This is much cheaper on structs than on VARIANT values."""
    return F.unhex(F.md5(to_json(F.struct("generated", *_CONTENT_COLUMNS)))).alias(
        "fingerprint"
    )


@dataclass(frozen=True)
class EventTable:
    """Stores the latest report per event, and reports with no event key, under ``path``."""

    spark: SparkSession
    path: str

    @property
    def events(self) -> Journal:
        return Journal(self.spark, f"{self.path}/events", _REPORT_SCHEMA, EVENT_KEY)

    @property
    def set_aside(self) -> Journal:
        return Journal(
            self.spark,
            f"{self.path}/set_aside",
            f"{_REPORT_SCHEMA}, fingerprint BINARY",
        )

    def merge(self, reports: DataFrame) -> DataFrame:
        """Upsert reports and return each event key with its outcome: inserted, updated or stale.

        Only changed rows are written, so the merge is idempotent. Ties between reports with the
        same version are broken deterministically by content hash.
        """
        if "fingerprint" not in reports.columns:
            reports = reports.select("*", _fingerprint())
        version = F.struct(*_VERSION_COLUMNS)
        sort_key = F.struct(*_VERSION_COLUMNS, "fingerprint")
        latest = (
            reports.where(has_event_key())
            .groupBy(*EVENT_KEY)
            .agg(
                F.max_by(
                    F.struct(*_VERSION_COLUMNS, *_CONTENT_COLUMNS), sort_key
                ).alias("report")
            )
            .select(*EVENT_KEY, "report.*")
        )
        existing = self.events.read().select(*EVENT_KEY, version.alias("stored"))
        outcome = (
            F.when(F.isnull("stored"), "inserted")
            .when(version > F.col("stored"), "updated")
            .otherwise("stale")
        )
        results = materialize(
            latest.join(existing, EVENT_KEY, "left").withColumn("outcome", outcome)
        )
        keyless = reports.where(~has_event_key()).dropDuplicates(["fingerprint"])
        self.set_aside.commit(
            keyless.join(self.set_aside.read(), "fingerprint", "left_anti")
        )
        self.events.commit(results.where(F.col("outcome") != "stale"))
        return results.select(*EVENT_KEY, "outcome")
