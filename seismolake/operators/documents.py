"""Validate feed documents and flatten them to one record per feature.

All transformations are shuffle-free column expressions, so they work in batch and streaming jobs.
"""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions import json_values as json
from seismolake.operators.columns import computed_once


class FieldRule(NamedTuple):
    """A validation rule for a feed field, applied only when the field's parent is an object."""

    name: str
    fits: Callable[[Column, str], Column]
    required: bool = False


# The feed schema. Unknown keys are allowed everywhere; optional fields may be absent or null.
ENVELOPE_FIELDS = (
    FieldRule("type", json.is_text, required=True),
    FieldRule("metadata", json.is_object, required=True),
    FieldRule("metadata.generated", json.is_integer),
    FieldRule("metadata.url", json.is_text),
    FieldRule("metadata.title", json.is_text),
    FieldRule("metadata.status", json.is_integer),
    FieldRule("metadata.api", json.is_text),
    FieldRule("metadata.count", json.is_integer),
    FieldRule("features", json.is_array, required=True),
    FieldRule("bbox", json.is_floats),
)
FEATURE_FIELDS = (
    FieldRule("type", json.is_text, required=True),
    FieldRule("properties", json.is_object),
    FieldRule("geometry", json.is_object, required=True),
    FieldRule("geometry.type", json.is_text, required=True),
    FieldRule("geometry.coordinates", json.is_floats, required=True),
    FieldRule("id", json.is_text),
)

# Outcomes for accepted responses, and for all responses whose body passes schema validation.
ACCEPTED_OUTCOMES = ("ok", "empty")
WELL_FORMED_OUTCOMES = (*ACCEPTED_OUTCOMES, "bad_record")


def _schema_errors(value: Column, rules: Sequence[FieldRule]) -> Column:
    """Return all violations of ``rules`` in a JSON value as an array of (field, problem)."""

    def make_error(name: str, problem: str) -> Column:
        return F.expr(f"named_struct('field', '{name}', 'problem', '{problem}')")

    def check_rule(rule: FieldRule) -> Column:
        path = f"$.{rule.name}"
        error = F.when(
            json.is_present(value, path), make_error(rule.name, "wrong_type")
        )
        if rule.required:
            parent = path.rpartition(".")[0]
            error = error.when(
                json.is_object(value, parent), make_error(rule.name, "missing")
            )
        return F.when(~rule.fits(value, path), error)

    return F.when(
        json.is_object(value), F.array_compact(F.array(*map(check_rule, rules)))
    ).when(F.isnotnull(value), F.array(make_error("$", "wrong_type")))


# Cache these large expressions to avoid rebuilding them for every micro-batch.
@cache
def _envelope_errors() -> Column:
    return _schema_errors(F.col("document"), ENVELOPE_FIELDS)


@cache
def _errors_by_feature() -> Column:
    return F.transform(
        "features", lambda feature: _schema_errors(feature, FEATURE_FIELDS)
    )


@cache
def _is_too_large() -> Column:
    return F.isnull("document") & json.may_exceed_parser_limits("body")


def _with_document(responses: DataFrame) -> DataFrame:
    document = F.when(F.col("status") == 200, json.parse_json("body"))
    return computed_once(responses, document=document)


def parse_documents(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``document`` and extract ``features``, ``generated`` and ``bbox``.

    The document is null unless the status is 200 and the body is JSON. The schema is not validated.
    """
    return computed_once(
        _with_document(responses),
        features=F.try_variant_get("document", "$.features", "array<variant>"),
        generated=json.get_integer(F.col("document"), "$.metadata.generated"),
        bbox=F.try_variant_get("document", "$.bbox", "array<double>"),
    )


def validate_documents(responses: DataFrame) -> DataFrame:
    """Parse and validate responses, adding ``outcome``, ``faults`` and a ``submitted`` record count.

    The outcome identifies the first failed check: http_error, malformed, bad_envelope, bad_feature
    or bad_record. Otherwise it is ok or empty. One invalid feature rejects the whole document.
    ``faults`` lists the distinct schema violations. An unparseable body that may exceed Spark's
    size or nesting limits is classified as too_large instead of malformed.
    """
    validated_df = computed_once(
        parse_documents(responses),
        _in_envelope=_envelope_errors(),
        _in_features=F.array_distinct(F.flatten(_errors_by_feature())),
        _too_large=_is_too_large(),
    )
    outcome = (
        F.when(~F.col("status").eqNullSafe(200), "http_error")
        .when(F.col("_too_large"), "too_large")
        .when(F.isnull("document"), "malformed")
        .when(F.size("_in_envelope") > 0, "bad_envelope")
        .when(F.size("_in_features") > 0, "bad_feature")
        .when(F.size("features") == 0, "empty")
        .when(F.isnull("generated"), "bad_record")
        .otherwise("ok")
    )
    errors = F.when(outcome == "bad_envelope", F.col("_in_envelope")).when(
        outcome == "bad_feature", F.col("_in_features")
    )
    submitted = F.when(outcome == "ok", F.size("features")).otherwise(0).cast("bigint")
    return validated_df.withColumns(
        {"outcome": outcome, "faults": errors, "submitted": submitted}
    ).drop("_in_envelope", "_in_features", "_too_large")


def find_envelope_errors(responses: DataFrame) -> DataFrame:
    """Return one row per envelope schema error, with ``poll_id``, ``field`` and ``problem``."""
    return _with_document(responses).select("poll_id", F.inline(_envelope_errors()))


def find_feature_errors(responses: DataFrame) -> DataFrame:
    """Return one row per feature error, with ``poll_id``, ``pos``, ``field`` and ``problem``."""
    feature = F.posexplode("features").alias("pos", "feature")
    features = with_feature_faults(
        parse_documents(responses).select("poll_id", feature)
    )
    return features.select("poll_id", "pos", F.inline("faults"))


def with_feature_faults(features: DataFrame) -> DataFrame:
    """Add each exploded feature's schema errors as ``faults``, which is empty if it is valid."""
    return computed_once(
        features, faults=_schema_errors(F.col("feature"), FEATURE_FIELDS)
    )


def count_invalid_features() -> Column:
    """Count the ``features`` in a document that fail schema validation."""
    return F.size(
        F.filter(_errors_by_feature(), lambda errors: F.size(errors) > 0)
    ).cast("bigint")


def extract_record_fields(feature: Column) -> dict[str, Column]:
    """Extract and cast the record fields of a valid feature, dropping its top-level id and type."""
    return {
        "properties": json.get_object(feature, "$.properties"),
        "properties_json": F.try_variant_get(feature, "$.properties", "string"),
        "geometry_type": F.try_variant_get(feature, "$.geometry.type", "string"),
        "geometry_coordinates": extract_coordinates(feature),
    }


def extract_coordinates(feature: Column) -> Column:
    return F.try_variant_get(feature, "$.geometry.coordinates", "array<double>")


def flatten(
    documents: DataFrame, *keep_cols: Column | str, keep_all: bool = False
) -> DataFrame:
    """Explode accepted documents into one flat record per feature, with a zero-based ``pos``.

    With ``keep_all``, a document that yields no records produces one row with a null ``pos``.
    """
    # Extracting raw properties from the body is several times faster than serializing a VARIANT.
    raw_features = F.from_json("body", "features ARRAY<STRUCT<properties: STRING>>")[
        "features"
    ]
    pairs = F.when(
        F.col("outcome") == "ok", F.arrays_zip("features", raw_features.alias("texts"))
    )
    explode = F.posexplode_outer if keep_all else F.posexplode
    features = documents.select(
        *keep_cols, "generated", "bbox", explode(pairs).alias("pos", "pair")
    )
    fields = extract_record_fields(F.col("pair.features"))
    fields["properties_json"] = F.col("pair.texts.properties")
    return features.withColumns(fields).drop("pair")


def encode_record_line() -> Column:
    """Serialize a flat record as a JSON ``line`` with exactly its five fields, including nulls."""
    geometry_json = json.to_json(
        F.struct("geometry_type", "geometry_coordinates", "bbox")
    )
    return F.concat(
        F.lit('{"generated":'),
        F.col("generated").cast("string"),
        F.lit(',"properties":'),
        F.coalesce("properties_json", F.lit("null")),
        F.overlay(geometry_json, F.lit(","), 1),
    ).alias("line")


def line_bytes() -> Column:
    """Return the size of ``line`` in UTF-8 bytes, plus one for the trailing newline."""
    return (F.octet_length("line") + 1).cast("bigint")
