"""Tests for full and incremental warehouse loads, including failure handling."""

import json

import pytest
from pyspark.sql import functions as F

from seismolake.functions.records import parse_partition_columns
from seismolake.operators.curation import curate, curate_lines
from seismolake.plans import workflow
from seismolake.plans.run_log import RunLog
from seismolake.plans.upsert import EventTable, prepare_lake_reports
from seismolake.sources.warehouse import Warehouse
from tests.rows import (
    FOLDER,
    read_lake_files,
    make_line,
    make_record,
    records,
    table,
    collect_sorted_tuples,
)

NEXT_HOUR = "2026/01/05/04"
NEXT_DAY = "2026/01/06/00"


def test_deduplicates_only_within_hourly_partition(spark):
    partitions = [FOLDER, FOLDER, NEXT_HOUR, "2026/1/5/3", "restored/01/05/03"]
    curated_df = curate(
        records(spark, [make_record(folder=partition) for partition in partitions])
    )
    expected = [(None, 1), (202615, 1), (20260105, 1), (20260105, 2)]
    assert collect_sorted_tuples(curated_df, "ingest_date", "copies") == expected


# Each case holds two JSON-encoded properties objects and whether they count as duplicates.
JSON_EQUIVALENCE_CASES = [
    ('{"y": {"a": 1, "b": null}}', '{"y": {"a": 1}}', True),
    (
        '{"a": null, "b": null, "c": 1, "d": null, "e": [{"f": null}]}',
        '{"e": [{}], "c": 1}',
        True,
    ),
    (r'{"a\"\\": null, "\u00e9": "\/"}', '{"é": "/"}', True),
    (
        '{"n": [1, 2.5, 0.0001, 1767100000000]}',
        '{"n": [1.0, 25e-1, 1E-4, 1.7671e12]}',
        True,
    ),
    ('{"n": 1e0, "z": -0.0}', '{"n": 1, "z": 0}', True),
    ('{"n": 9007199254740993}', '{"n": 9007199254740992}', False),
    ('{"n": 0.5, "y": "None"}', '{"n": 0.5}', False),
    ('{"code": 3}', '{"code": "3"}', False),
    ('{"code": 70000001}', '{"code": 1.5}', False),
    ('{"s": "[1.0]"}', '{"s": "[1]"}', False),
    ('{"s": ["a,", ":null,"]}', '{"s": ["a,"]}', False),
    ('{"list": [1, null]}', '{"list": [1]}', False),
]


def test_deduplicates_only_equivalent_raw_records_and_preserves_values(spark):
    lines = [
        {"folder": f"1/0/{case_id:02}/0", "line": f'{{"properties": {payload}}}'}
        for case_id, (*payloads, _) in enumerate(JSON_EQUIVALENCE_CASES)
        for payload in payloads
    ]
    lines_df = table(spark, "folder STRING, line STRING", lines).withColumns(
        parse_partition_columns()
    )
    curated_rows = collect_sorted_tuples(
        curate_lines(lines_df).select("ingest_date", F.to_json("properties"))
    )
    for case_id, (*payloads, are_equal) in enumerate(JSON_EQUIVALENCE_CASES):
        values = [
            json.loads(payload)
            for date, payload in curated_rows
            if date == 1000 + case_id
        ]
        assert len(values) == (1 if are_equal else 2), payloads
        assert all(value in map(json.loads, payloads) for value in values)


def test_table_replacement_retains_files_for_existing_readers(spark, database):
    target = Warehouse(spark, database, "curated", shred=True)
    target.replace_all(curate(records(spark, [make_record("a")])))
    assert [name for name, dtype in target.read().dtypes if dtype == "variant"] == [
        "properties",
        "geometry_coordinates",
        "bbox",
    ]
    old_files = target.read().inputFiles()
    target.replace_all(curate(records(spark, [make_record("b"), make_record("c")])))
    assert (spark.read.parquet(*old_files).count(), target.read().count()) == (1, 2)
    unused_dirs = tuple(path.rpartition("/")[2] for path in target.unused_loads())
    assert len(unused_dirs) == 2 and old_files[0].split("/")[-2] in unused_dirs
    with pytest.raises(ValueError, match="by_date"):
        Warehouse(spark, database, "curated", by_date=True).create()


def test_failed_crawl_triggers_alert_and_stops_workflow(spark, tmp_path, database):
    target = Warehouse(spark, database, "curated")
    run_log = RunLog(spark, f"{tmp_path}/log")
    with pytest.raises(Exception, match="nowhere"):
        workflow.crawl_and_curate(
            spark, "nowhere://lake", database, "reports", target, run_log
        )
    assert collect_sorted_tuples(run_log.events(), "component", "state") == [
        ("crawler", "Failed"),
        ("crawler", "Started"),
    ]
    assert collect_sorted_tuples(run_log.alerts(), "name", "subject") == [
        ("reports-crawl", None)
    ]


def test_failed_job_triggers_alert(spark, tmp_path, database):
    run_log = RunLog(spark, f"{tmp_path}/log", "prod")
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        workflow.run_curation(
            spark, database, "gone", Warehouse(spark, database, "curated"), run_log
        )
    expected_alert = ("gone-curate - prod", "ALARM:\n gone-curate failed in prod!")
    assert collect_sorted_tuples(run_log.alerts(), "subject", "message") == [
        expected_alert
    ]


def test_merge_upserts_full_reports_and_ignores_stale_versions(spark, tmp_path):
    event_table = EventTable(spark, str(tmp_path))
    initial_reports = [
        make_record("a", updated=5, place="first"),
        make_record("b", updated=5, place="first"),
    ]
    for _ in range(2):
        event_table.merge(
            prepare_lake_reports(records(spark, [*initial_reports, make_record(None)]))
        )
    updates = [
        make_record(code, updated=n, generated=10**13)
        for code, n in zip("abc", (4, 6, None))
    ]
    outcomes_df = event_table.merge(prepare_lake_reports(records(spark, updates)))
    assert collect_sorted_tuples(outcomes_df, "outcome") == [
        ("inserted",),
        ("stale",),
        ("updated",),
    ]
    assert (
        collect_sorted_tuples(
            event_table.merge(prepare_lake_reports(records(spark, updates))), "outcome"
        )
        == [("stale",)] * 3
    )

    place = F.variant_get("properties", "$.place", "string")
    current_df = event_table.events.read().select(
        "code", place, F.to_json("geometry_coordinates")
    )
    point = "[10.5,20.5,5.0]"
    assert collect_sorted_tuples(current_df) == [
        ("a", "first", point),
        ("b", None, point),
        ("c", None, point),
    ]
    assert collect_sorted_tuples(event_table.set_aside.read(), "net", "code") == [
        ("aa", None)
    ]


def test_merge_breaks_version_ties_independently_of_input_order(spark, tmp_path):
    tied_reports = [make_record("a", place=place) for place in "xyz"]
    results = []
    for name, reports in (
        ("forwards", tied_reports),
        ("backwards", tied_reports[::-1]),
    ):
        event_table = EventTable(spark, str(tmp_path / name))
        event_table.merge(prepare_lake_reports(records(spark, reports)))
        results.append(
            collect_sorted_tuples(
                event_table.events.read().select(F.to_json("properties"))
            )
        )
    assert results[0] == results[1]


def test_deduplication_groups_by_hash_first_without_splitting_equal_rows(spark, capsys):
    values = (0.0, -0.0, float("nan"), -float("nan"), None, None)
    records_df = records(
        spark, [make_record(position=(value, 1.0), mag=value) for value in values]
    )
    curated_df = curate(
        records_df.withColumn(
            "tags", F.create_map(F.lit("a"), "generated")
        ).repartition(2)
    )
    curated_df.explain("extended")
    assert "Aggregate [xxhash64(" in capsys.readouterr().out
    assert collect_sorted_tuples(curated_df, "copies") == [(2,)] * 3
