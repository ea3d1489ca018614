"""Synthetic test tables covering boundary values, ties, nulls and malformed data."""

import json
import random
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from seismolake.functions.times import DAY_MS, HOUR_MS
from seismolake.sources.tables import TABLE_SCHEMAS, table_path
from tests import rows
from tests.rows import ABSENT, START_MS, timestamp_at, make_document, feature, make_line


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            rows.make_arrow_table(schema, tables.get(name, [])),
            table_path(data_dir, name),
        )
    return str(data_dir)


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    responses = _make_responses(rng)
    outbox = _make_outbox(rng)
    records = _make_lake_records(rng)
    fetch_faults = [
        {
            "poll_id": poll["poll_id"],
            "attempt": attempt,
            "status": rng.choice([None, 429, 503]),
        }
        for poll in responses
        for attempt in range(1, 5)
        if rng.random() < 0.4
    ]
    put_faults = [
        {"record_id": record["record_id"], "send_no": send_no, "error_code": error_code}
        for record in rng.sample(outbox, 40)
        for send_no in range(1, rng.choice([2, 3, 6, 7, 9]))
        for error_code in [rng.choice([None, "", *["Busy"] * 14])]
    ]
    stale_types = {
        "generated": "string",
        "properties": "struct",
        "properties.gone": "bigint",
    }
    return {
        "feeds": _make_feeds(),
        "feed_responses": responses,
        "fetch_faults": fetch_faults + fetch_faults[:9],
        "outbox_lines": outbox,
        "put_faults": put_faults + put_faults[:9],
        "lake_lines": _make_lake_lines(),
        "catalog_partitions": [
            {"folder": folder, "registered_ts": timestamp_at()}
            for folder in (rows.FOLDER, "2025/01/01/00", "old one/a=b/100%/ü")
        ],
        "catalog_columns": [
            {"field_path": p, "data_type": t} for p, t in stale_types.items()
        ],
        "lake_records": records,
        "warehouse_rows": _make_warehouse_rows(rng, records),
        "run_events": _make_run_events(rng),
        "hourly_answers": _make_hourly_answers(rng, responses),
        "publish_faults": [
            {
                "event_id": event_id,
                "attempt": attempt,
                "error_code": rng.choice([None, "Busy"]),
            }
            for event_id in range(450)
            for attempt in [*range(1, rng.choice([1, 1, 2, 4, 5, 10])), 3, 12]
        ],
    }


def _make_feeds() -> list[dict]:
    return [
        rows.make_feed(1, hours=30),
        rows.make_feed(
            2,
            hours=10.5,
            window_hours=2,
            range_start=timestamp_at(microseconds=999_999),
        ),
        rows.make_feed(3, hours=0),
        rows.make_feed(4, hours=-2),
        rows.make_feed(5, hours=9, window_hours=0),
        rows.make_feed(6, hours=9, window_hours=-1),
        rows.make_feed(7, window_hours=1_000_000),
    ]


def _make_responses(rng: random.Random) -> list[dict]:
    valid_doc = make_document(
        feature(), feature("2"), bbox=[10.5, 20.5, 5, 10.5, 20.5, 5]
    )
    edge_case_features = [
        feature(properties=None, id=ABSENT),
        feature(properties=ABSENT, id=7, type=True, coordinates=[]),
        feature(properties={}, coordinates=[999]),
        feature(
            properties={"code": 12, "mag": "4.5", "a b": {"é": [1, None]}, "tz": "None"}
        ),
        feature(properties={"code": 'x\n"y"', "Code": "other", "mag": "strong", "": 1}),
        feature(
            geometry={"type": 3, "coordinates": ["1.5", True, " 2 ", "1e2"], "more": 1}
        ),
    ]
    invalid_features = [
        None,
        7,
        [feature()],
        feature(type=ABSENT, id={"n": 1}),
        feature(geometry=None, properties='{"code": "1"}'),
        feature(geometry="Point", properties=[["code", "1"]]),
        feature(geometry={"type": [], "Coordinates": [1, 2]}),
        *(
            feature(coordinates=coords)
            for coords in ([[1, 2]], [1, None], [1, "x"], ["1f"], "1,2", {})
        ),
    ]
    bodies = [
        valid_doc,
        valid_doc,
        json.dumps(valid_doc, indent=2, sort_keys=True),
        make_document(
            *edge_case_features, bbox=["0", 0, False, 5, 5, 5], unknown={"a": 1}
        ),
        make_document(
            feature(), *invalid_features, *edge_case_features, generated="12", bbox=[]
        ),
        make_document(feature(), None, generated=ABSENT),
        make_document(None, type=ABSENT),
        make_document(),
        make_document(generated=None),
        make_document(feature(), metadata={}),
        *(
            make_document(feature(), generated=value)
            for value in (1.9, -1.9, True, "1.9", "", [1])
        ),
        make_document(
            feature(),
            metadata={"generated": 5, "count": True, "status": "200", "api": 3},
        ),
        make_document(
            metadata={"url": {}, "title": [], "api": [1], "count": "many", "status": {}}
        ),
        make_document(
            type=None, metadata="none", features={"type": "Feature"}, bbox="0,0"
        ),
        make_document(
            Type="FeatureCollection",
            type=ABSENT,
            metadata=None,
            features=None,
            bbox=[None],
        ),
        [valid_doc],
        *(None, "", " ", "null", "42", '"text"', "<html>", "404 Not Found"),
        json.dumps(valid_doc)[:-1],
        json.dumps(valid_doc) * 2,
    ]
    cases = [(body, 200) for body in bodies] + [
        (valid_doc, s) for s in (None, 204, 304, 400, 503)
    ]
    cases += [(make_document(feature(str(n % 3))), 200) for n in range(40)]
    responses = []
    for poll_id, (body, status) in enumerate(cases):
        hour = rng.choice([0, 0, 1, 2, 3.5, 5, 6.5, 9, 12, 21, 40])
        start = timestamp_at(hours=hour - rng.choice([1, 1, 1.5, 4, 0, -1]))
        fields = {
            "feed_id": rng.choice([1, 1, 2, 2, 3, 5, 6, 99]),
            "window_start": start,
        }
        responses.append(rows.make_response(poll_id, body, status, hour, **fields))
    return responses


def _make_hourly_answers(rng: random.Random, responses: list[dict]) -> list[dict]:
    hourly_responses = []
    for feed, hour, attempt in product(_make_feeds(), range(-1, 31), range(1, 5)):
        start_ms = START_MS + hour * HOUR_MS
        times = [start_ms + ms for ms in (-1, 0, 999, 1000, HOUR_MS // 2, HOUR_MS)]
        times += [None, str(start_ms), start_ms + 0.5]
        boundary_doc = make_document(
            *(feature(properties={"time": time, "code": hour}) for time in times * 2)
        )
        response = rng.choice(
            [rows.make_response(0, boundary_doc, hour=hour % 3), rng.choice(responses)]
        )
        start = feed["range_start"] + timedelta(hours=hour)
        if rng.random() < 0.7:
            hourly_responses.append(
                response | feed | {"window_start": start, "attempt": attempt}
            )
    return hourly_responses + hourly_responses[:30]


def _make_outbox(rng: random.Random) -> list[dict]:
    sizes_by_poll = [
        [5] * 498,
        [5] * 499,
        [2_000_000, 2_000_000, 3],
        [10, 4_000_001, 10],
        [2_500_000] * 3,
        [7],
    ]
    outbox = [
        {
            "poll_id": poll_id,
            "pos": pos * 1000 - 3000,
            "line": "é" + "x" * (size - 3),
            "arrival_ts": timestamp_at(
                minutes=59, seconds=rng.choice([0, 59.999, 60, 61, 86_400])
            ),
        }
        for poll_id, sizes in enumerate(sizes_by_poll)
        for pos, size in enumerate(sizes)
    ]
    rng.shuffle(outbox)
    return [
        record | {"record_id": record_id} for record_id, record in enumerate(outbox)
    ]


def _make_lake_lines() -> list[dict]:
    baseline = make_line(code="1", mag=2.0, place="é", felt=None)
    reserialized = json.dumps(
        json.loads(make_line(place="é", mag=2, code="1")), ensure_ascii=False
    )
    schema_drift = [
        make_line(code="1", mag=2.0, place="é", resent=1),
        make_line(code="2", mag=1.5, magType="ml", nested={"a": 1, "b": [[]], "c": {}}),
        make_line(code="2", mag=1.5, magtype="ml", nested={"b": [[]], "a": 1, "c": {}}),
        make_line(
            code="3",
            mixed={"x": 1, "y": 2},
            flag=True,
            listed=[{"n": 1}, {"n": 2.5}, None],
        ),
        make_line(
            code="3",
            mixed={"y": 2, "x": 1},
            flag=True,
            listed=[{"n": 1}, {"n": 2.5}, None],
        ),
        make_line(
            code="4", mixed="text", **{"it's `odd`: ${x}\\": 1, "VOID": None, "7": []}
        ),
    ]
    incomplete = [
        "{}",
        '{"generated": 1, "tag": "x", "properties": null}',
        '{"generated": 1, "tag": "y", "Tag": 1, "partition_0": "z"}',
        '{"generated": 1, "geometry_type": "Point"}',
        '{"generated": 1, "geometry_type": "Point", "geometry_coordinates": [1, null]}',
        '{"generated": 1, "geometry_type": "", "geometry_coordinates": [], "bbox": [null]}',
        '  {"generated": 2, "geometry_type": "", "geometry_coordinates": [], "bbox": []}  ',
    ]
    malformed = [
        "",
        "   ",
        "\t",
        "null",
        "[1]",
        f"[{baseline}]",
        baseline * 2,
        baseline[:-1],
        baseline[30:],
        "x",
    ]
    files = [
        (rows.FOLDER, [baseline, reserialized, *malformed]),
        ("2026/01/05/04", [baseline, *incomplete]),
        ("2026/1/5/3", [baseline, baseline]),
        ("restored/01/05/03", [baseline]),
        ("2026/01/06/00", malformed),
        ("by hand/a=b/50% + [more]/ü:1", [baseline, *schema_drift]),
        (rows.FOLDER, [reserialized, *schema_drift]),
        ("restored/01/05/03", [baseline, schema_drift[0]]),
    ]
    return [
        {
            "folder": folder,
            "file_name": f"file-{file_index}.json",
            "line_no": line_no,
            "line": line,
            "written_ts": timestamp_at(days=file_index),
        }
        for file_index, (folder, lines) in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_lake_records(rng: random.Random) -> list[dict]:
    """Generate records with low-cardinality fields to exercise every tie-breaking rule."""
    centres = [
        (179.99, 0.0),
        (-179.99, 0.0),
        (0.0, 89.99),
        (120.0, 89.99),
        (-0.01, -0.01),
    ]
    invalid_positions = [
        [],
        [5.0],
        [200.0, 0.0, 1.0],
        [None, 1.0, 1.0],
        [180.0, -90.0, None, 4.0],
    ]
    places = [
        "3 km N of Town, Région",
        "A of B of C,  RÉGION ",
        "Sea",
        "Here,",
        " ",
        None,
    ]
    folders = [rows.FOLDER] * 3 + [
        "2026/01/05/04",
        "2026/01/06/00",
        "2026/1/5/3",
        "old/1/5/3",
    ]
    offsets = [
        0,
        1,
        16_000,
        16_001,
        HOUR_MS,
        2 * HOUR_MS + 1,
        6 * HOUR_MS,
        DAY_MS,
        DAY_MS + 1,
    ]
    offsets += [7 * DAY_MS, -36 * HOUR_MS, -37 * HOUR_MS]

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def make_random_record() -> dict:
        lon, lat = rng.choice(centres)
        position = [
            lon,
            lat - rng.choice([0, 0, 0.07, 0.14, 0.6]),
            rng.choice([-1, 8, 90]),
        ]
        return rows.make_record(
            code=maybe_null(str(rng.randrange(120))),
            position=rng.choice(invalid_positions) if rng.random() < 0.08 else position,
            generated=START_MS + rng.choice([0, 1, DAY_MS, 3 * DAY_MS]),
            folder=rng.choice(folders),
            net=maybe_null(rng.choice(["aa", "aa", "aa1", "AA", "é", ""])),
            time=maybe_null(START_MS + rng.choice(offsets)),
            updated=maybe_null(START_MS + rng.choice([-2 * DAY_MS, 0, 0, 5])),
            mag=maybe_null(
                rng.choice([-9.99, -2.0, 1.25, 2.5, 2.5, 4.99, 5.0, 6.5, 10.0, 10.5])
            ),
            status=maybe_null(rng.choice(["automatic", "reviewed", "REVIEWED"])),
            type=maybe_null(
                rng.choice(["earthquake", "earthquake", "explosion", "Earthquake"])
            ),
            place=rng.choice(places),
            ids=maybe_null(
                rng.choice(["", ",,", f", aa{rng.randrange(400)} ,,b{lon},"])
            ),
            types=maybe_null(
                rng.choice(["", ",origin, origin ,Origin,", "picks,origin"])
            ),
            tz=rng.choice([None, "None", "none"]),
            cdi=maybe_null(rng.uniform(1, 9)),
            nst=maybe_null(rng.randrange(40)),
            gap=maybe_null(rng.uniform(1, 300)),
            rms=maybe_null(rng.uniform(0, 2)),
        )

    records = [make_random_record() for _ in range(900)]
    same_timestamp = [
        rows.make_record(f"t{n}", time=START_MS + 77, net="bb") for n in range(60)
    ]
    before_1970 = [
        rows.make_record(f"p{n}", time=-1 - n, generated=-5) for n in range(3)
    ]
    without_properties = [rows.make_record() | {"properties": None}] * 2
    cross_partition_duplicates = [
        record | {"partition_3": "23"} for record in records[:20]
    ]
    return (
        records
        + records[:60]
        + cross_partition_duplicates
        + same_timestamp
        + before_1970
        + without_properties
    )


def _make_warehouse_rows(rng: random.Random, records: list[dict]) -> list[dict]:
    base_rows = [
        {
            "generated": rng.choice([record["generated"]] * 5 + [None]),
            "properties": json.dumps(record["properties"]),
            "geometry_type": "Point",
            "geometry_coordinates": json.dumps(record["geometry_coordinates"]),
            "ingest_date": rng.choice([20260105, 20260105, 20250101, None]),
        }
        for record in records[:150]
    ]
    mistyped_props = {
        "net": "zz",
        "code": "None",
        "mag": "2.5",
        "mmi": "None",
        "felt": "3",
        "place": {},
    }
    edge_case_rows = [
        {},
        {
            "properties": json.dumps(mistyped_props),
            "geometry_coordinates": '["1.5", "x"]',
            "bbox": "[]",
        },
        {"properties": '{"net": "zz", "code": "1"', "geometry_coordinates": "[1, 2"},
        {
            "properties": '{"net": "zz", "code": "1"} and more',
            "geometry_coordinates": "{}",
        },
        {"properties": '{"time": true, "felt": 3.7}'},
        {"properties": '{"time": "5.0", "felt": 3.0}'},
        {"properties": "[1]", "ingest_date": -1},
    ]
    return base_rows + base_rows[:20] + edge_case_rows


def _make_run_events(rng: random.Random) -> list[dict]:
    states = {
        "ingest": ["SUCCEEDED", "FAILED"],
        "crawler": ["Started", "Succeeded", "Succeeded", "Failed", "FAILED", None],
        "job": [
            "RUNNING",
            "RUNNING",
            "RUNNING",
            "SUCCEEDED",
            "FAILED",
            "TIMEOUT",
            "Failed",
            None,
        ],
        "Job": ["FAILED"],
    }
    events = []
    for event_id in range(400):
        component = rng.choice([*states, "ingest", "crawler", "job"])
        seconds = rng.choice(
            [0, 0, 59.999999, 60, 130, 180, 300, 600, 600.000001, 5000]
        )
        fields = {
            "run_id": rng.randrange(30),
            "workflow_id": rng.choice([None, 1, *range(60)]),
            "name": rng.choice(["short", "🌋é" * 40]),
            "environment": rng.choice(["dev", "prod", None]),
            "errors": rng.choice([None, 0, 0, 1, 2, -1]),
        }
        state = rng.choice(states[component])
        events.append(
            rows.make_run_event(event_id, component, state, seconds, **fields)
        )
    return events + events[:80]
