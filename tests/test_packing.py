"""Tests for greedy batching, including polls that are split across multiple tasks."""

import random

import pytest

from seismolake.operators.packing import BatchLimits, assign_batches
from seismolake.session import session_settings
from tests.rows import table, collect_sorted_tuples

SIZES_SCHEMA = "poll_id BIGINT, pos INT, record_id BIGINT, n_bytes BIGINT"


def pack_sequentially(sizes: list[int], limits: BatchLimits) -> list[int]:
    batches = [[]]
    for size in sizes:
        current_batch = batches[-1]
        if current_batch and (
            len(current_batch) == limits.records
            or sum(current_batch) + size > limits.n_bytes
        ):
            batches.append([])
        batches[-1].append(size)
    return [batch_no for batch_no, batch in enumerate(batches) for _ in batch]


def test_batches_respect_default_limits(spark):
    cases = [
        ([1] * 498, [498]),
        ([1] * 1000, [498, 498, 4]),
        ([2_000_000, 2_000_000, 1], [2, 1]),
        ([10, 4_000_001, 10], [1, 1, 1]),
        ([2_500_000] * 4, [1, 1, 1, 1]),
    ]
    lines = [
        {"poll_id": poll_id, "pos": pos, "record_id": pos, "n_bytes": size}
        for poll_id, (sizes, _) in enumerate(cases)
        for pos, size in enumerate(sizes)
    ]
    counts_df = (
        assign_batches(table(spark, SIZES_SCHEMA, lines))
        .groupBy("poll_id", "batch_no")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        (poll_id, *batch)
        for poll_id, (_, sizes) in enumerate(cases)
        for batch in enumerate(sizes)
    ]


@pytest.mark.parametrize("section_positions", [1, 7, 200, 10**6])
def test_distributed_packing_matches_sequential_packing(
    spark, many_tasks, section_positions
):
    rng = random.Random(section_positions)
    limits = BatchLimits(records=9, n_bytes=100)
    lines, expected = [], []
    for poll_id, length in enumerate([1, 2, 30, 900]):
        sizes = rng.choices([1, 2, 3, 50, 100, 101], [30, 30, 30, 6, 1, 1], k=length)
        positions = sorted(rng.choices(range(-500, 1500), k=length))
        for pos, size, batch_no in zip(
            positions, sizes, pack_sequentially(sizes, limits)
        ):
            expected.append((len(lines), batch_no))
            lines.append(
                {
                    "poll_id": poll_id,
                    "pos": pos,
                    "record_id": len(lines),
                    "n_bytes": size,
                }
            )
    rng.shuffle(lines)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    ):
        batched_df = assign_batches(
            table(spark, SIZES_SCHEMA, lines), limits, section_positions
        )
        assert collect_sorted_tuples(batched_df, "record_id", "batch_no") == expected
