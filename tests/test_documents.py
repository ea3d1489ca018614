"""Tests for feed schema validation, type coercion and flattening."""

import json

from pyspark.sql import functions as F

from seismolake import schemas
from seismolake.operators import documents
from tests.rows import (
    ABSENT,
    START_MS,
    make_document,
    feature,
    make_response,
    table,
    collect_sorted_tuples,
)

# Synthetic response bodies and their expected outcomes. Most are intentionally invalid.
VALIDATION_CASES = [
    (make_document(feature()), "ok"),
    (make_document(feature(), bbox=None, unknown=1), "ok"),
    (make_document(feature(properties=None, id=ABSENT, coordinates=[])), "ok"),
    (
        make_document(
            feature(), metadata={"generated": 1, "count": 1e30, "status": "9" * 30}
        ),
        "ok",
    ),
    (make_document(), "empty"),
    (make_document(metadata={}), "empty"),
    (make_document(feature(), metadata={}), "bad_record"),
    (make_document(feature(), generated=1e30), "bad_record"),
    (make_document(feature(), feature(geometry=None)), "bad_feature"),
    (make_document(feature(), None, generated=None), "bad_feature"),
    (make_document(feature(properties=7)), "bad_feature"),
    (make_document(feature(properties="{}")), "bad_feature"),
    *(
        (make_document(feature(coordinates=[1, invalid_value])), "bad_feature")
        for invalid_value in (
            None,
            [2],
            "x",
            "",
            "true",
            "NaN",
            "-Infinity",
            "1e999",
            "2d",
            "0x1p3",
        )
    ),
    (make_document(None, type=None), "bad_envelope"),
    (make_document(generated="1.9"), "bad_envelope"),
    (make_document(features={}), "bad_envelope"),
    ([make_document()], "bad_envelope"),
    ("null", "bad_envelope"),
    *(
        (body, "malformed")
        for body in (None, "", "{", "{'type': 1}", "503 Unavailable", "1,2")
    ),
    (json.dumps(make_document()) + "]", "malformed"),
    (json.dumps(make_document()) + " {}", "malformed"),
    ("[" * 999 + "]" * 999, "bad_envelope"),
    ("[" * 1000 + "]" * 1000, "too_large"),
    (f"[{'7' * 1000}]", "bad_envelope"),
    (f"[{'7' * 1001}]", "too_large"),
    ({"k" * 50_000: 1}, "bad_envelope"),
    ({"k" * 50_001: 1}, "too_large"),
    ("[" + "[]," * 2000, "malformed"),
    ('["' + "[" * 2000 + "7" * 60_000, "malformed"),
]


def make_responses_df(spark, *bodies):
    return table(
        spark,
        schemas.FEED_RESPONSES,
        [make_response(*poll) for poll in enumerate(bodies)],
    )


def flatten_to_lines(spark, body) -> list[str]:
    flattened_df = documents.flatten(
        documents.validate_documents(make_responses_df(spark, body))
    )
    return [
        line
        for _, line in collect_sorted_tuples(
            flattened_df.select("pos", documents.encode_record_line())
        )
    ]


def test_validation_reports_first_failing_stage(spark):
    validated_df = documents.validate_documents(
        make_responses_df(spark, *(body for body, _ in VALIDATION_CASES))
    )
    actual = [
        (VALIDATION_CASES[n][0], outcome)
        for n, outcome in collect_sorted_tuples(validated_df, "poll_id", "outcome")
    ]
    assert actual == VALIDATION_CASES


def test_valid_body_with_non_200_status_submits_no_records(spark):
    responses = [
        make_response(n, make_document(feature()), status)
        for n, status in enumerate([200, 204, 503, None])
    ]
    validated_df = documents.validate_documents(
        table(spark, schemas.FEED_RESPONSES, responses)
    )
    assert collect_sorted_tuples(validated_df, "outcome", "submitted") == [
        ("http_error", 0)
    ] * 3 + [("ok", 1)]


def test_encoded_line_has_five_fields_and_preserves_properties(spark):
    properties = {
        "tz": "None",
        "felt": None,
        "mag": "2.5",
        "deep": {"é\n": [1, 2.0, None, {}]},
    }
    body = make_document(feature(properties=properties), bbox=[1, 2, 3, 4, 5, 6])
    (line,) = flatten_to_lines(spark, json.dumps(body, indent=2))
    assert "\n" not in line
    assert json.loads(line) == {
        "generated": START_MS,
        "properties": properties,
        "geometry_type": "Point",
        "geometry_coordinates": [10.5, 20.5, 5.0],
        "bbox": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
    }


def test_coerces_types_and_writes_missing_fields_as_null(spark):
    mistyped_feature = feature(
        properties=ABSENT, geometry={"type": 3, "coordinates": ["2.5", True]}
    )
    (line,) = flatten_to_lines(spark, make_document(mistyped_feature, generated="12"))
    assert json.loads(line) == {
        "generated": 12,
        "properties": None,
        "geometry_type": "3",
        "geometry_coordinates": [2.5, 1.0],
        "bbox": None,
    }


def test_flatten_preserves_feature_order_and_duplicates(spark):
    lines = flatten_to_lines(spark, make_document(*map(feature, "baab")))
    assert [json.loads(line)["properties"]["code"] for line in lines] == list("baab")


def test_reports_all_validation_errors(spark):
    features = [
        feature(),
        7,
        feature(type=None, geometry={"type": {}}),
        feature(geometry="x"),
    ]
    responses_df = make_responses_df(
        spark, make_document(*features, type=ABSENT, generated="soon", bbox=[[1]])
    )
    assert collect_sorted_tuples(
        documents.find_envelope_errors(responses_df), "field", "problem"
    ) == [
        ("bbox", "wrong_type"),
        ("metadata.generated", "wrong_type"),
        ("type", "missing"),
    ]
    assert collect_sorted_tuples(
        documents.find_feature_errors(responses_df), "pos", "field", "problem"
    ) == [
        (1, "$", "wrong_type"),
        (2, "geometry.coordinates", "missing"),
        (2, "geometry.type", "wrong_type"),
        (2, "type", "missing"),
        (3, "geometry", "wrong_type"),
    ]


def test_line_size_counts_bytes_including_newline(spark):
    size_df = (
        spark.range(1).select(F.lit("é🌋").alias("line")).select(documents.line_bytes())
    )
    assert size_df.first()[0] == 7
