"""DuckDB SQL fragments shared by the queries' SQL definitions."""

_NUMERIC_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_PROPERTIES = """
    mag place time updated tz url detail felt cdi mmi alert status tsunami sig net code ids sources
    types nst dmin rms gap magtype type title
""".split()

INGEST_DATE = "try_cast(partition_0 || partition_1 || partition_2 AS INTEGER)"
HAS_MAG = "mag BETWEEN -2 AND 10"
HAS_LOCATION = "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"


def utc(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')"


def hour_folder(timestamp: str) -> str:
    return f"strftime({utc(timestamp)}, '%Y/%m/%d/%H')"


def distance_km(left: str, right: str) -> str:
    return f"""(2 * 6371 * asin(least(1, sqrt(
        sin(radians({left}.lat - {right}.lat) / 2) ^ 2
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
          * sin(radians({left}.lon - {right}.lon) / 2) ^ 2))))"""


def report_order_by(direction: str) -> str:
    coordinates = "[coalesce(value, '-inf'::DOUBLE) FOR value IN geometry_coordinates]"
    columns = (
        "updated",
        "generated",
        *(f'"{name}"' for name in _PROPERTIES),
        coordinates,
    )
    return ", ".join(f"{column} {direction}" for column in columns)


REPORTS_CTE = """
reports AS (
    SELECT unnest(properties), generated, geometry_coordinates, geometry_coordinates[1] AS lon,
           geometry_coordinates[2] AS lat, geometry_coordinates[3] AS depth
    FROM lake_records WHERE properties.net IS NOT NULL AND properties.code IS NOT NULL
)"""

CURRENT_EVENTS_CTE = f"""{REPORTS_CTE},
current_events AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY net, code ORDER BY {report_order_by("DESC NULLS LAST")}) = 1
)"""

LOCATED_EVENTS_CTE = f"""{CURRENT_EVENTS_CTE},
placed AS (
    SELECT net, code, "time", mag, lon, lat FROM current_events
    WHERE {HAS_LOCATION} AND "time" IS NOT NULL
),
sized AS (SELECT * FROM placed WHERE {HAS_MAG})"""

CURATED_CTE = f"""
curated AS (SELECT *, {INGEST_DATE} AS ingest_date FROM (SELECT DISTINCT * FROM lake_records))"""

LINE_RECORDS_CTE = """
line_values AS (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS value FROM lake_lines),
line_records AS (
    SELECT *, (value ->> '$.generated')::BIGINT AS generated, value -> '$.properties' AS properties,
           value ->> '$.geometry_type' AS geometry_type,
           (value -> '$.geometry_coordinates')::DOUBLE[] AS geometry_coordinates,
           (value -> '$.bbox')::DOUBLE[] AS bbox
    FROM line_values WHERE json_type(value) = 'OBJECT'
)"""

WAREHOUSE_VALUES_CTE = """
warehouse_values AS (
    SELECT ingest_date, generated,
           CASE WHEN json_valid(properties) THEN properties::JSON END AS properties,
           CASE WHEN json_valid(geometry_coordinates) THEN geometry_coordinates::JSON END AS point
    FROM warehouse_rows
)"""


def json_text(value: str, path: str) -> str:
    return f"""CASE WHEN json_type({value}, '{path}') NOT IN ('OBJECT', 'ARRAY')
        THEN {value} ->> '{path}' END"""


def json_number(value: str, path: str) -> str:
    return f"try_cast({value} ->> '{path}' AS DOUBLE)"


def json_whole_number(value: str, path: str) -> str:
    return f"""CASE WHEN {json_number(value, path)} % 1 = 0
        THEN try_cast({value} ->> '{path}' AS BIGINT) END"""


def json_integer(value: str, path: str) -> str:
    text = f"({value} ->> '{path}')"
    return f"""CASE
        WHEN json_type({value}, '{path}') = 'BOOLEAN' THEN ({text} = 'true')::BIGINT
        WHEN regexp_full_match({text}, '\\s*[+-]?\\d+\\s*') THEN try_cast({text} AS BIGINT)
        WHEN json_type({value}, '{path}') IN ({_NUMERIC_TYPES})
            THEN try_cast(trunc(try_cast({text} AS DOUBLE)) AS BIGINT) END"""


def json_floats(value: str, path: str) -> str:
    return f"""CASE WHEN json_type({value}, '{path}') = 'ARRAY' THEN [
        CASE WHEN json_type(item) = 'BOOLEAN' THEN ((item ->> '$') = 'true')::DOUBLE
             ELSE try_cast(item ->> '$' AS DOUBLE) END
        FOR item IN json_extract({value}, '{path}[*]')] END"""


def json_canonical_form(value: str) -> str:
    """Build SQL listing a JSON value's sorted non-null nodes, for format-independent comparison."""
    return f"""(
        SELECT list_sort(list(leaf.fullkey || '=' || CASE
            WHEN leaf.type IN ({_NUMERIC_TYPES}) THEN leaf.value::DOUBLE::VARCHAR
            WHEN leaf.type IN ('OBJECT', 'ARRAY') THEN leaf.type ELSE leaf.value::VARCHAR END))
        FROM json_tree({value}) leaf WHERE leaf.type <> 'NULL')"""


def _schema_errors(value: str, fields: dict[str, str]) -> str:
    """Build SQL listing a JSON value's schema errors. A '!' type suffix marks a required field."""
    checks = []
    for name, type_spec in fields.items():
        path = f"$.{name}"
        json_type = f"json_type({value}, '{path}')"
        floats = json_floats(value, path)
        type_check = {
            "text": f"{json_type} NOT IN ('OBJECT', 'ARRAY')",
            "object": f"{json_type} = 'OBJECT'",
            "array": f"{json_type} = 'ARRAY'",
            "integer": f"{json_integer(value, path)} IS NOT NULL",
            "floats": f"list_count({floats}) = len({floats})",
        }[type_spec.rstrip("!")]
        required = f"{type_spec.endswith('!')} AND json_type({value}, '{path.rpartition('.')[0]}')"
        checks.append(f"""{{field: '{name}', problem: CASE
            WHEN coalesce({json_type}, 'NULL') = 'NULL'
                THEN CASE WHEN {required} = 'OBJECT' THEN 'missing' END
            WHEN ({type_check}) IS NOT TRUE THEN 'wrong_type' END}}""")
    return f"""CASE WHEN json_type({value}) = 'OBJECT'
        THEN [fault FOR fault IN [{", ".join(checks)}] IF fault.problem IS NOT NULL]
        ELSE [{{field: '$', problem: 'wrong_type'}}] END"""


_ENVELOPE_FIELDS = {
    "type": "text!",
    "metadata": "object!",
    "metadata.generated": "integer",
    "metadata.url": "text",
    "metadata.title": "text",
    "metadata.status": "integer",
    "metadata.api": "text",
    "metadata.count": "integer",
    "features": "array!",
    "bbox": "floats",
}
_FEATURE_FIELDS = {
    "type": "text!",
    "properties": "object",
    "geometry": "object!",
    "geometry.type": "text!",
    "geometry.coordinates": "floats!",
    "id": "text",
}

FEED_RECORDS_CTE = f"""
bodies AS (
    SELECT * EXCLUDE (body), CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc
    FROM feed_responses
),
envelopes AS (
    SELECT *, {_schema_errors("doc", _ENVELOPE_FIELDS)} AS faults,
           {json_integer("doc", "$.metadata.generated")} AS generated,
           {json_floats("doc", "$.bbox")} AS bbox, json_extract(doc, '$.features[*]') AS features
    FROM bodies
),
features AS (
    SELECT *, {_schema_errors("feature", _FEATURE_FIELDS)} AS faults
    FROM (SELECT poll_id, generate_subscripts(features, 1)::INTEGER - 1 AS pos,
                 unnest(features) AS feature FROM envelopes)
),
polls AS (
    SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
                   WHEN doc IS NULL THEN 'malformed'
                   WHEN len(faults) > 0 THEN 'bad_envelope'
                   WHEN bad_features > 0 THEN 'bad_feature'
                   WHEN len(features) = 0 THEN 'empty'
                   WHEN generated IS NULL THEN 'bad_record' ELSE 'ok' END AS outcome
    FROM envelopes LEFT JOIN (
        SELECT poll_id, count(*) AS bad_features FROM features WHERE len(faults) > 0 GROUP BY ALL
    ) USING (poll_id)
),
feed_records AS (
    SELECT poll_id, pos, outcome, bad_features, arrival_ts, generated, bbox,
           CASE WHEN json_type(feature, '$.properties') = 'OBJECT'
                THEN feature -> '$.properties' END AS properties,
           feature ->> '$.geometry.type' AS geometry_type,
           {json_floats("feature", "$.geometry.coordinates")} AS geometry_coordinates
    FROM features JOIN polls USING (poll_id) WHERE len(features.faults) = 0
)"""

# Every fetch attempt for each recorded hour, plus the final attempt. The ``polls`` and
# ``feed_records`` CTEs from ``FEED_RECORDS_CTE`` read these attempts instead of ``feed_responses``.
HOURLY_ATTEMPTS_CTE = f"""
attempts AS (
    SELECT {{feed: feed_id, start: window_start, number: number}} AS poll_id,
           number::INTEGER AS number, feed_id, window_start, status, body, arrival_ts
    FROM hourly_answers JOIN range(1, 4) numbers(number) ON attempt BETWEEN 1 AND number
    WINDOW own AS (PARTITION BY feed_id, window_start, number)
    QUALIFY row_number() OVER (own ORDER BY attempt DESC) = 1 AND min(attempt) OVER own = 1
),
{FEED_RECORDS_CTE.replace("FROM feed_responses", "FROM attempts")},
last_attempts AS (
    SELECT *, coalesce(status, 400) < 400
              AND outcome NOT IN ('malformed', 'bad_envelope', 'bad_feature') AS fetched
    FROM polls WHERE fetched OR number = 3
    QUALIFY row_number() OVER (PARTITION BY feed_id, window_start ORDER BY number) = 1
)"""

POSITION_COLUMNS = """
    geometry_coordinates[1] AS lon, geometry_coordinates[2] AS lat,
    geometry_coordinates[3] AS depth, bbox[1] AS bbox_west"""

RECORD_SUMMARY_COLUMNS = f"""
    generated, geometry_type, {json_text("properties", "$.code")} AS code,
    {json_number("properties", "$.mag")} AS mag, {POSITION_COLUMNS}"""
