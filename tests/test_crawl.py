"""Tests for schema inference and registering the lake table in the catalog."""

import json
from seismolake.plans.crawl import PartitionChanges, crawl
from seismolake.plans.line_check import quarantine_invalid_lines
from seismolake.sources.lake import append_lines, stage_delivery, read_lines
from tests.rows import (
    FOLDER,
    read_lake_files,
    make_line,
    table,
    collect_sorted_tuples,
    write_lake,
)

TYPE_INFERENCE_CASES = {
    "whole": ([1, None, -(2**63)], {"": "bigint"}),
    "huge": ([1, 2**63], {"": "double"}),
    "dotted": ([1, 2.0], {"": "double"}),
    "flag": ([True], {"": "boolean"}),
    "flag_or_number": ([True, 1], {"": "string"}),
    "date_like": (["2026-01-05"], {"": "string"}),
    "always_null": ([None], {"": "string"}),
    "object_or_array": ([{"a": 1}, [1]], {"": "string"}),
    "empty_object": ([{}], {"": "struct"}),
    "empty_array": ([[]], {"": "array", "[]": "string"}),
    "cased": ([{"a": 1}, {"A": 1}], {"": "struct", ".a": "bigint", ".A": "bigint"}),
    "DECIMAL": (
        [[{"a": 1}], [{"a": 1e30}]],
        {"": "array", "[]": "struct", "[].a": "double"},
    ),
}


def test_crawl_syncs_schema_and_partitions_idempotently(spark, tmp_path, database):
    lake_path = write_lake(
        tmp_path / "lake", {f"{FOLDER}/a": [make_line(code="a", felt=1)]}
    )
    crawl(spark, lake_path, database, "reports").table.add_folders(["2020/01/01/00"])
    query = f"SELECT properties.*, partition_1 FROM {database}.reports"
    assert collect_sorted_tuples(spark.sql(query)) == [("a", 1, "01")]

    new_files = {
        f"{FOLDER}/b": [make_line(code="b", felt="many")],
        "2026/1/5/3/c": [make_line(new=True)],
    }
    files_before = read_lake_files(write_lake(tmp_path / "lake", new_files))
    first_crawl = crawl(spark, lake_path, database, "reports")
    assert first_crawl.folders == PartitionChanges(
        {"2026/1/5/3"}, {"2020/01/01/00"}, {FOLDER}
    )
    expected = [
        (None, None, True, "1"),
        ("a", "1", None, "01"),
        ("b", "many", None, "01"),
    ]
    assert collect_sorted_tuples(spark.sql(query)) == expected

    second_crawl = crawl(spark, lake_path, database, "reports")
    assert second_crawl.folders == PartitionChanges(
        set(), set(), {FOLDER, "2026/1/5/3"}
    )
    assert (
        second_crawl.schema == first_crawl.schema
        and collect_sorted_tuples(spark.sql(query)) == expected
    )
    assert read_lake_files(lake_path) == files_before


def test_arbitrary_json_keys_become_escaped_column_names(spark, tmp_path, database):
    special_key = "it's `odd`: ${spark.app.name}\\"
    line = json.dumps(
        {"properties": {special_key: 1}, "tag": 2, "Tag": 3, "partition_0": 4, "": 5}
    )
    lake_path = write_lake(tmp_path / "lake", {f"{FOLDER}/a": [line]})
    crawled_df = crawl(spark, lake_path, database, "reports").table.records()
    expected = {
        "properties": {special_key: 1},
        "tag": 2,
        "Tag_": 3,
        "partition_0_": 4,
        "_": 5,
    }
    assert crawled_df.toArrow().select(list(expected)).to_pylist() == [expected]


def test_partition_filter_is_pushed_down_to_scan(spark, tmp_path, database, capsys):
    lake_path = write_lake(tmp_path / "lake", {f"{FOLDER}/a": [make_line()]})
    crawl(spark, lake_path, database, "reports").table.records().where(
        "partition_3 = '03'"
    ).explain("formatted")
    (partition_filters,) = [
        line for line in capsys.readouterr().out.splitlines() if "PartitionFil" in line
    ]
    assert "= 03" in partition_filters


def test_reads_partitions_with_hidden_prefixes_but_skips_staged_deliveries(
    spark, tmp_path, database
):
    partitions = [
        ".old/1/2/3",
        "2026/01/_[05]/03",
        "2026/01/05/_03",
        "_restored/01/05/03",
    ]
    lines_df = spark.createDataFrame(
        [(partition, "{}") for partition in partitions], ["folder", "line"]
    )
    lake_path = str(tmp_path / "lake")
    append_lines(lines_df, lake_path)
    stage_delivery(lines_df, lake_path, "unfinished")
    crawled_df = crawl(spark, lake_path, database, "reports").table.records()
    assert sorted(map("/".join, collect_sorted_tuples(crawled_df))) == sorted(
        partitions
    )
    assert read_lines(spark, lake_path).count() == len(partitions)


def test_line_exceeding_parser_limit_is_reported_as_too_large(
    spark, tmp_path, database
):
    lines = [make_line(), make_line(note="x" * 21_000_000), "{"]
    lake_path = write_lake(tmp_path / "lake", {f"{FOLDER}/a": lines})
    crawl_result = crawl(spark, lake_path, database, "reports")
    assert (crawl_result.skipped_lines, crawl_result.too_large_lines) == (2, 1)
    check_result = quarantine_invalid_lines(
        read_lines(spark, lake_path), str(tmp_path / "damaged")
    )
    assert collect_sorted_tuples(check_result.quarantine, "reason") == [
        ("malformed",),
        ("too_large",),
    ]
