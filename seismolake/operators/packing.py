"""Pack each poll's lines, in order, into batches limited by record count and byte size.

Greedy packing is sequential: where a batch ends depends on where it starts. To avoid processing a
large poll in a single task, it is split into sections by position. A batch left open by one section
can end at only a few hundred positions in the next, so all sections compute their end state for
each candidate in parallel. A scan over these small summaries then gives each section's start state.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from seismolake.operators.documents import line_bytes

SECTION_POSITIONS = 65_536

_SECTION_SUMMARY_SCHEMA = """
    poll_id BIGINT, _section BIGINT, head ARRAY<BIGINT>,
    opened ARRAY<BIGINT>, records ARRAY<BIGINT>, n_bytes ARRAY<BIGINT>
"""
_SECTION_START_SCHEMA = "poll_id BIGINT, _section BIGINT, _open_batch ARRAY<BIGINT>"


class BatchLimits(NamedTuple):
    """The endpoint's per-request limits. A line that exceeds the byte limit is sent alone."""

    records: int = 498
    n_bytes: int = 4_000_000


class _OpenBatch(NamedTuple):
    batch_no: int = 0
    records: int = 0
    n_bytes: int = 0


def assign_batches(
    lines: DataFrame,
    limits: BatchLimits = BatchLimits(),
    section_positions: int = SECTION_POSITIONS,
) -> DataFrame:
    """Add a 0-based ``batch_no`` per ``poll_id``, ordering lines by ``pos`` and ``record_id``.

    Line sizes are read from ``n_bytes``, which is computed from ``line`` if the column is missing.
    """
    if "n_bytes" not in lines.columns:
        lines = lines.withColumn("n_bytes", line_bytes())
    sections = lines.withColumn("_section", F.floor(F.col("pos") / section_positions))
    multi_section_polls = (
        sections.groupBy("poll_id")
        .agg((F.min("_section") < F.max("_section")).alias("is_long"))
        .where("is_long")
    )
    start_states = (
        sections.select("poll_id", "_section", "pos", "record_id", "n_bytes")
        .join(multi_section_polls, "poll_id", "left_semi")
        .groupBy("poll_id", "_section")
        .applyInArrow(
            lambda section: _summarise_section(limits, section), _SECTION_SUMMARY_SCHEMA
        )
        .repartition("poll_id")
        .sortWithinPartitions("poll_id", "_section")
        .mapInArrow(partial(_propagate_open_batches, limits), _SECTION_START_SCHEMA)
    )
    schema = StructType(lines.schema.fields + [StructField("batch_no", IntegerType())])
    return (
        sections.repartition("poll_id", "_section")
        .join(start_states, ["poll_id", "_section"], "left")
        .select(*lines.columns, "_section", "_open_batch")
        .sortWithinPartitions("poll_id", "_section", "pos", "record_id")
        .mapInArrow(partial(_assign_batch_numbers, limits), schema)
    )


def pack_batches(lines: DataFrame, limits: BatchLimits = BatchLimits()) -> DataFrame:
    """Return one row per batch with its position range and size, without shuffling line text."""
    sizes = lines.select("poll_id", "pos", "record_id", line_bytes().alias("n_bytes"))
    return (
        assign_batches(sizes, limits)
        .groupBy("poll_id", "batch_no")
        .agg(
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
            F.count("*").alias("records"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def _compute_byte_offsets(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the starting byte offset of each line, followed by the total size."""
    return np.concatenate(([0], np.cumsum(lines["n_bytes"].to_numpy())))


def _find_batch_end(
    limits: BatchLimits, offsets: np.ndarray, start, batch=_OpenBatch()
):
    """Return the index of the first line at or after ``start`` that does not fit in ``batch``.

    ``start`` may be a single index or an array of indices.
    """
    end_by_bytes = (
        offsets.searchsorted(offsets[start] + limits.n_bytes - batch.n_bytes, "right")
        - 1
    )
    end_by_count = start + limits.records - batch.records
    return np.maximum(
        np.minimum(end_by_bytes, end_by_count), start + (batch.records == 0)
    )


def _summarise_section(limits: BatchLimits, section: pa.Table) -> pa.Table:
    """Compute the batch count and last batch size for each possible first batch boundary."""
    offsets = _compute_byte_offsets(
        section.sort_by([("pos", "ascending"), ("record_id", "ascending")])
    )
    n_lines = section.num_rows
    batch_ends = _find_batch_end(limits, offsets, np.arange(n_lines))
    last_start = np.arange(min(n_lines, limits.records + 1))
    batch_counts = np.ones_like(last_start)
    while (has_next := batch_ends[last_start] < n_lines).any():
        last_start = np.where(has_next, batch_ends[last_start], last_start)
        batch_counts += has_next
    return pa.table(
        {
            "poll_id": section["poll_id"][:1],
            "_section": section["_section"][:1],
            "head": [offsets[: len(batch_counts) + 1]],
            "opened": [batch_counts],
            "records": [n_lines - last_start],
            "n_bytes": [offsets[n_lines] - offsets[last_start]],
        }
    )


def _propagate_open_batches(
    limits: BatchLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan the sorted summaries and yield the open batch at the start of each section."""
    poll_id, batch = None, _OpenBatch()
    for summaries in batches:
        start_states = []
        for index in range(summaries.num_rows):
            (section,) = summaries.slice(index, 1).to_pylist()
            if section["poll_id"] != poll_id:
                poll_id, batch = section["poll_id"], _OpenBatch()
            start_states.append(list(batch))
            offsets = np.array(section["head"])
            end = int(_find_batch_end(limits, offsets, 0, batch))
            if end == len(section["opened"]):
                batch = _OpenBatch(
                    batch.batch_no, batch.records + end, batch.n_bytes + offsets[end]
                )
            else:
                batch_no = batch.batch_no + section["opened"][end]
                batch = _OpenBatch(
                    batch_no, section["records"][end], section["n_bytes"][end]
                )
        open_batches = pa.array(start_states, pa.list_(pa.int64()))
        yield summaries.select(["poll_id", "_section"]).append_column(
            "_open_batch", open_batches
        )


def _assign_batch_numbers(
    limits: BatchLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign ``batch_no`` to the sorted lines of a partition, one delivery batch at a time."""
    current_key, batch = None, _OpenBatch()
    for lines in batches:
        offsets = _compute_byte_offsets(lines)
        polls = lines["poll_id"].to_numpy()
        sections = lines["_section"].to_numpy()
        boundaries = (
            np.flatnonzero((polls[1:] != polls[:-1]) | (sections[1:] != sections[:-1]))
            + 1
        )
        batch_numbers = np.empty(lines.num_rows, np.int32)
        start = 0
        for stop in (*boundaries, lines.num_rows):
            if (polls[start], sections[start]) != current_key:
                current_key = (polls[start], sections[start])
                batch = _OpenBatch(*(lines["_open_batch"][start].as_py() or ()))
            while (end := _find_batch_end(limits, offsets, start, batch)) < stop:
                batch_numbers[start:end] = batch.batch_no
                start, batch = end, _OpenBatch(batch.batch_no + 1)
            batch_numbers[start:stop] = batch.batch_no
            n_bytes = batch.n_bytes + offsets[stop] - offsets[start]
            start, batch = stop, _OpenBatch(
                batch.batch_no, batch.records + stop - start, n_bytes
            )
        numbered = lines.append_column("batch_no", pa.array(batch_numbers))
        yield numbered.drop_columns(["_section", "_open_batch"])
