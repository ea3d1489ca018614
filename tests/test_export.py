"""Tests that exported GeoJSON can be re-ingested as a feed."""

import json

from seismolake import schemas
from seismolake.operators import documents
from seismolake.plans.export import export_geojson
from tests.rows import (
    START_MS,
    read_lake_files,
    make_record,
    records,
    make_response,
    table,
    collect_sorted_tuples,
)


def test_exported_pages_round_trip_through_ingest(spark, tmp_path, many_tasks):
    reports = [
        make_record(code, time=START_MS - n, place="é\n")
        for n, code in enumerate("abcd")
    ]
    reports.append(make_record("e", (1.0, 2.0, None, 4.0)))
    export_geojson(records(spark, reports), str(tmp_path / "export"), page_size=2)

    files = read_lake_files(tmp_path / "export")
    assert all(name.startswith("event_day=2026-01-0") for name in files)
    pages = [
        json.loads(line) for content in files.values() for line in content.splitlines()
    ]
    assert sorted(page["metadata"]["count"] for page in pages) == [1, 2, 2]
    responses = [make_response(page["metadata"]["page_no"], page) for page in pages]
    validated_df = documents.validate_documents(
        table(spark, schemas.FEED_RESPONSES, responses)
    )
    flattened_df = documents.flatten(validated_df, "poll_id").select(
        "poll_id", "pos", documents.encode_record_line()
    )
    ingested = [json.loads(line) for *_, line in collect_sorted_tuples(flattened_df)]
    assert [record["properties"]["code"] for record in ingested] == list("dcbae")
    assert ingested[0]["properties"]["place"] == "é\n"
    assert ingested[-1]["geometry_coordinates"] == [1.0, 2.0]
