"""Test data builders and helpers. All events, places and URLs are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seismolake import schemas

START = datetime(2026, 1, 5, 3, tzinfo=UTC)
START_MS = round(START.timestamp() * 1000)
FOLDER = "2026/01/05/03"
ABSENT = object()


def timestamp_at(**offset) -> datetime:
    return START + timedelta(**offset)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def table(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    arrow_table = df.select(*columns or "*").toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def feature(code="1", coordinates=(10.5, 20.5, 5), **fields) -> dict:
    defaults = {
        "type": "Feature",
        "properties": {"net": "aa", "code": code, "mag": 2.5},
        "geometry": _drop_absent_fields({"type": "Point", "coordinates": coordinates}),
        "id": f"aa{code}",
    }
    return _drop_absent_fields(defaults | fields)


def make_document(*features, generated=START_MS, **fields) -> dict:
    defaults = {
        "type": "FeatureCollection",
        "metadata": _drop_absent_fields({"generated": generated}),
        "features": list(features),
    }
    return _drop_absent_fields(defaults | fields)


def make_response(poll_id: int, body, status=200, hour=0, **fields) -> dict:
    """Build a poll response for the hour ending at ``hour``, JSON-encoding non-string bodies."""
    return {
        "poll_id": poll_id,
        "feed_id": 1,
        "url": f"https://feed.example/{poll_id}",
        "window_start": timestamp_at(hours=hour - 1),
        "window_end": timestamp_at(hours=hour),
        "status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "arrival_ts": timestamp_at(hours=hour, seconds=5),
    } | fields


def make_feed(feed_id=1, hours=3, **fields) -> dict:
    return {
        "feed_id": feed_id,
        "api_url": f"https://feed.example/{feed_id}",
        "range_start": START,
        "range_end": timestamp_at(hours=hours),
    } | fields


def make_line(generated=START_MS, **properties) -> str:
    return json.dumps(
        {
            "generated": generated,
            "properties": properties,
            "geometry_type": "Point",
            "geometry_coordinates": [1.5, 2.5, 3],
            "bbox": None,
        }
    )


def make_record(
    code="1", position=(10.5, 20.5, 5.0), generated=START_MS, folder=FOLDER, **fields
):
    """Build a lake table row. Extra keyword arguments are merged into ``properties``."""
    defaults = {
        "net": "aa",
        "code": code,
        "time": START_MS,
        "updated": START_MS,
        "mag": 2.5,
    }
    return {
        "generated": generated,
        "properties": defaults | fields,
        "geometry_type": "Point",
        "geometry_coordinates": list(position),
        **dict(zip(schemas.PARTITION_COLUMNS, folder.split("/"))),
    }


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, schemas.LAKE_RECORDS, rows)


def make_run_event(
    event_id: int, component: str, state: str | None, seconds=0.0, **fields
) -> dict:
    return {
        "event_id": event_id,
        "run_id": event_id,
        "ts": timestamp_at(seconds=seconds),
        "component": component,
        "name": component,
        "environment": "dev",
        "state": state,
    } | fields


def write_lake(lake_path: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (lake_path / name).parent.mkdir(parents=True, exist_ok=True)
        (lake_path / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(lake_path)


def read_lake_files(lake_path: Path | str) -> dict[str, bytes]:
    """Return the contents of all non-hidden lake files, keyed by relative path."""
    return {
        str(path.relative_to(lake_path)): path.read_bytes()
        for path in Path(lake_path).rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(lake_path).parts)
    }


def read_lake_codes(lake_path: Path | str) -> list[tuple[str, str]]:
    """Return sorted (partition path, event code) pairs, one per line in the lake."""
    return sorted(
        (name.rpartition("/")[0], json.loads(line)["properties"]["code"])
        for name, content in read_lake_files(lake_path).items()
        for line in content.splitlines()
    )
