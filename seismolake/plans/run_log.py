"""Log job state changes in the format that the monitoring jobs read."""

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seismolake import schemas
from seismolake.plans.alerts import ALERTS_SCHEMA, DEFAULT_ENVIRONMENT, record_alerts
from seismolake.sources.tables import read_or_empty

# State names for each component: (started, succeeded, failed).
STATES = {
    "ingest": ("RUNNING", "SUCCEEDED", "FAILED"),
    "crawler": ("Started", "Succeeded", "Failed"),
    "job": ("RUNNING", "SUCCEEDED", "FAILED"),
}


def _new_id() -> int:
    return secrets.randbits(63)


@dataclass
class Run:
    """A running stage. Ingest uses ``errors`` to count non-fatal poll failures."""

    run_id: int = field(default_factory=_new_id)
    errors: int = 0


@dataclass(frozen=True)
class RunLog:
    """A workflow's interface to the run events and alerts stored under ``path``."""

    spark: SparkSession
    path: str
    environment: str = DEFAULT_ENVIRONMENT
    workflow_id: int = field(default_factory=_new_id)

    def events(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/events", schemas.RUN_EVENTS)

    def alerts(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/alerts", ALERTS_SCHEMA)

    @contextmanager
    def stage(self, component: str, name: str) -> Iterator[Run]:
        """Log the start and end of a block and alert on errors. Exceptions are re-raised."""
        started, succeeded, failed = STATES[component]
        run, is_ingest = Run(), component == "ingest"

        def log_state(state: str) -> None:
            event = {
                "event_id": _new_id(),
                "run_id": run.run_id,
                "workflow_id": None if is_ingest else self.workflow_id,
                "ts": datetime.now(UTC),
                "component": component,
                "name": name,
                "environment": self.environment,
                "state": state,
                "errors": run.errors if is_ingest else None,
            }
            event_df = self.spark.createDataFrame(
                pa.Table.from_pylist([event]), schemas.RUN_EVENTS
            )
            event_df.write.parquet(f"{self.path}/events", mode="append")
            if run.errors:
                record_alerts(self.spark, f"{self.path}/events", f"{self.path}/alerts")

        log_state(started)
        try:
            yield run
        except Exception:
            run.errors += 1
            log_state(failed)
            raise
        log_state(succeeded)
