"""Validate ingested JSON lines against the flattened record schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from seismolake.functions.json_values import (
    is_floats,
    is_present,
    may_exceed_parser_limits,
)
from seismolake.operators.columns import computed_once
from seismolake.operators.json_schema import with_record
from seismolake.session import write_and_read


class LineValidationResult(NamedTuple):
    sound: int
    faulty: int
    quarantine: DataFrame


def quarantine_invalid_lines(
    lines: DataFrame, quarantine_path: str
) -> LineValidationResult:
    """Write each invalid ``line`` to a new table, with its other columns and the ``reason``."""
    counts = Observation()
    validated = computed_once(with_record(lines), reason=_rejection_reason()).drop(
        "record"
    )
    observed = validated.observe(
        counts,
        F.count_if(F.isnull("reason")).alias("sound"),
        F.count("reason").alias("faulty"),
    )
    quarantine = write_and_read(observed.where(F.isnotnull("reason")), quarantine_path)
    return LineValidationResult(**counts.get, quarantine=quarantine)


def _rejection_reason() -> Column:
    record = F.col("record")
    return (
        F.when(F.trim("line") == "", "blank")
        .when(record.isNull() & may_exceed_parser_limits("line"), "too_large")
        .when(record.isNull(), "malformed")
        .when(~is_present(record, "$.generated"), "generated")
        .when(~is_present(record, "$.geometry_type"), "geometry_type")
        .when(~is_floats(record, "$.geometry_coordinates"), "geometry_coordinates")
        .when(~is_floats(record, "$.bbox") & is_present(record, "$.bbox"), "bbox")
    )
