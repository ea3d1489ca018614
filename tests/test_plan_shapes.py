"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from seismolake import schemas
from seismolake.functions.records import parse_partition_columns
from seismolake.operators import documents
from seismolake.operators.curation import curate, curate_lines
from seismolake.queries import events, feed
from seismolake.session import stored
from seismolake.sources.endpoint import RECEIPTS_SCHEMA
from seismolake.sources.recordings import REPLAY_ENDPOINT
from seismolake.sources.tables import empty_table, read_table, table_path


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_validate_and_flatten_parses_json_once_without_shuffle(
    spark, data_dir, plan_of
):
    path = table_path(data_dir, "feed_responses")
    validated_df = documents.validate_documents(
        spark.read.schema(schemas.FEED_RESPONSES).parquet(path)
    )
    plan = plan_of(
        documents.flatten(validated_df).select(documents.encode_record_line())
    )
    assert plan.count("parseJson") == 1
    assert set(extract_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Generate",
        "Project",
        "Filter",
    }


def test_curate_shuffles_once_after_partial_aggregation(spark, data_dir, plan_of):
    operators = extract_operators(
        plan_of(curate(read_table(spark, data_dir, "lake_records")))
    )
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_curate_lines_shuffles_once_after_partial_aggregation(spark, data_dir, plan_of):
    lines_df = read_table(spark, data_dir, "lake_lines").withColumns(
        parse_partition_columns()
    )
    operators = extract_operators(plan_of(curate_lines(lines_df)))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_delivery_shuffles_line_text_once(spark, data_dir, plan_of):
    waves_df = REPLAY_ENDPOINT._in_waves(
        read_table(spark, data_dir, "outbox_lines"), stored
    )
    sent_df = REPLAY_ENDPOINT._send_wave(waves_df, empty_table(spark, RECEIPTS_SCHEMA))
    assert extract_operators(plan_of(sent_df)).count("Exchange") == 1


def test_single_wave_polls_skip_upfront_batch_assignment(spark, data_dir, plan_of):
    waves_df = REPLAY_ENDPOINT._in_waves(
        read_table(spark, data_dir, "outbox_lines"), stored
    )
    assert set(extract_operators(plan_of(waves_df))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_lookback_filter_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, plan_of
):
    plan = plan_of(feed.lookback_filter(spark, data_dir))
    assert (
        "GreaterThanOrEqual(properties.time" in plan
        and "LessThan(properties.time" in plan
    )
    assert "title" not in plan and "geometry" not in plan


def test_top_n_applies_limit_before_shuffle_and_scans_lake_once(
    spark, data_dir, plan_of
):
    plan = plan_of(events.strongest_by_region(spark, data_dir))
    assert "row_number(), 5, Partial" in plan and "lake_records" not in plan
    assert "title" not in plan and "geometry" not in plan


def test_packing_does_not_shuffle_line_text(spark, data_dir, plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plan_of(feed.batch_pack(spark, data_dir))
    )
    assert shuffle_inputs and not any("line#" in columns for columns in shuffle_inputs)
