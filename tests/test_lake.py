"""Tests for writing, reading, validating and compacting lake files. Corrupt lines are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from seismolake.functions.records import parse_partition_columns, ingest_date
from seismolake.plans.line_check import quarantine_invalid_lines
from seismolake.session import session_settings
from seismolake.sources import filesystem
from seismolake.sources.lake import (
    append_files,
    append_lines,
    list_files,
    read_lines,
    read_numbered_lines,
)
from tests.rows import (
    FOLDER,
    read_lake_files,
    make_line,
    table,
    collect_sorted_tuples,
    write_lake,
)

OTHER_FOLDER = "2026/01/05/04"


def lines(spark, *pairs):
    rows = [{"folder": folder, "line": text} for folder, text in pairs]
    return table(spark, "folder STRING, line STRING", rows)


def test_append_preserves_bytes_and_existing_files(spark, tmp_path):
    lake = write_lake(tmp_path, {f"{FOLDER}/old.json": ["old"]})
    append_lines(lines(spark, (FOLDER, ' "é" \\'), (OTHER_FOLDER, "")), lake)
    files = read_lake_files(lake)
    assert files.pop(f"{FOLDER}/old.json") == b"old\n"
    by_folder = {name.rpartition("/")[0]: content for name, content in files.items()}
    assert by_folder == {FOLDER: ' "é" \\\n'.encode(), OTHER_FOLDER: b"\n"}
    assert [path.name for path in tmp_path.iterdir()] == ["2026"]


def test_named_append_is_idempotent_after_partial_failure(spark, tmp_path, monkeypatch):
    def fail_after_first_move(spark, destinations):
        move_all(spark, dict([next(iter(destinations.items()))]))
        raise OSError

    move_all = filesystem.move_all
    pairs = [(FOLDER, "a"), (OTHER_FOLDER, "b")]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "move_all", fail_after_first_move)
        append_lines(lines(spark, *pairs), str(tmp_path), "batch-1")
    assert len(read_lake_files(tmp_path)) == 1
    for _ in range(2):
        append_lines(lines(spark, *pairs), str(tmp_path), "batch-1")
        assert collect_sorted_tuples(read_lines(spark, str(tmp_path))) == pairs


def test_append_merges_into_concurrently_created_partition(
    spark, tmp_path, monkeypatch
):
    def move_after_concurrent_write(spark, destinations):
        write_lake(tmp_path, {f"{FOLDER}/theirs": ["b"]})
        move_all(spark, destinations)

    move_all = filesystem.move_all
    monkeypatch.setattr(filesystem, "move_all", move_after_concurrent_write)
    append_lines(lines(spark, (FOLDER, "a"), (OTHER_FOLDER, "c")), str(tmp_path))
    assert collect_sorted_tuples(read_lines(spark, str(tmp_path))) == [
        (FOLDER, "a"),
        (FOLDER, "b"),
        (OTHER_FOLDER, "c"),
    ]


def test_append_files_preserves_file_boundaries_and_line_order(spark, tmp_path):
    df = spark.range(60).selectExpr(
        "concat('2026/01/05/0', id % 2) AS folder",
        "string(id % 10) AS file_name",
        "-id AS line_no",
    )
    append_files(df.withColumn("line", F.abs("line_no").cast("string")), str(tmp_path))
    files = sorted(
        list(map(int, content.split()))
        for content in read_lake_files(tmp_path).values()
    )
    assert files == [list(range(50 + last_digit, -1, -10)) for last_digit in range(10)]


def test_skewed_partition_is_written_by_multiple_tasks_and_moved_once(
    spark, tmp_path, monkeypatch
):
    def record_moves(spark, destinations):
        moved_paths.extend(destinations)
        move_all(spark, destinations)

    move_all, moved_paths = filesystem.move_all, []
    monkeypatch.setattr(filesystem, "move_all", record_moves)
    skewed_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        f"'{FOLDER}' AS folder", "sha(string(id)) AS line"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        append_lines(skewed_df, str(tmp_path))
    assert len(read_lake_files(tmp_path)) > 2 and len(moved_paths) == 1
    assert read_lines(spark, str(tmp_path)).distinct().count() == 20_000


@pytest.mark.parametrize(
    "folder", ["../../a/b", "2026/01/05", "_deliveries/1/5/3", "a//b/c"]
)
def test_append_writes_nothing_if_any_partition_path_is_invalid(
    spark, tmp_path, folder
):
    with pytest.raises(ValueError, match="four folder levels"):
        append_lines(
            lines(spark, (FOLDER, "a"), (folder, "b")), str(tmp_path / "in/the/lake")
        )
    assert not read_lake_files(tmp_path)


def test_files_outside_partition_layout_are_ignored(spark, tmp_path):
    files = {f"{FOLDER}/a": ["a"], "notes.txt": ["b"], f"{FOLDER}/deeper/c": ["c"]}
    lake = write_lake(tmp_path, files)
    assert collect_sorted_tuples(read_lines(spark, lake)) == [(FOLDER, "a")]
    assert collect_sorted_tuples(
        list_files(spark, lake), "folder", "file_name", "n_bytes"
    ) == [(FOLDER, "a", 2)]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    numbers = [str(number) for number in range(1, 2001)]
    lake = write_lake(
        tmp_path, {f"{FOLDER}/a b": numbers, f"{OTHER_FOLDER}/a b": numbers[:3]}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_lines = collect_sorted_tuples(read_numbered_lines(spark, lake))
    assert numbered_lines == [
        (folder, "a b", int(text), text)
        for folder, texts in ((FOLDER, numbers), (OTHER_FOLDER, numbers[:3]))
        for text in texts
    ]


def test_partition_filter_prunes_files(spark, tmp_path):
    # b.gz is not valid gzip, so the read fails unless the file is pruned.
    lake = write_lake(tmp_path, {f"{FOLDER}/a": ["a"], "2026/01/06/00/b.gz": ["b"]})
    lines_df = read_lines(spark, lake).withColumns(parse_partition_columns())
    assert collect_sorted_tuples(lines_df.where(ingest_date() == 20260105), "line") == [
        ("a",)
    ]


def test_malformed_lines_are_counted_and_quarantined_unchanged(spark, tmp_path):
    truncated_line = make_line(code="1")[:-9]
    result = quarantine_invalid_lines(
        lines(
            spark,
            (FOLDER, make_line()),
            (FOLDER, make_line()),
            (OTHER_FOLDER, truncated_line),
        ),
        str(tmp_path / "damaged"),
    )
    assert (result.sound, result.faulty) == (2, 1)
    assert collect_sorted_tuples(result.quarantine) == [
        (OTHER_FOLDER, truncated_line, "malformed")
    ]
