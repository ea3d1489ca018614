"""Explicit schemas for the tables that the jobs read and write.

TIMESTAMP columns are absolute instants. ``generated``, ``time`` and ``updated`` are epoch
milliseconds.
"""

# The lake's partition columns: year, month, day and hour of arrival.
PARTITION_COLUMNS = ("partition_0", "partition_1", "partition_2", "partition_3")

# The columns of a flat record, and the subset that the warehouse stores as VARIANT.
RECORD_COLUMNS = (
    "generated",
    "properties",
    "geometry_type",
    "geometry_coordinates",
    "bbox",
)
NESTED_COLUMNS = ("properties", "geometry_coordinates", "bbox")
WAREHOUSE_COLUMNS = (*RECORD_COLUMNS, "ingest_date")

FLAT_RECORD = """
    generated BIGINT, properties VARIANT, geometry_type STRING,
    geometry_coordinates ARRAY<DOUBLE>, bbox ARRAY<DOUBLE>
"""

WAREHOUSE = """
    generated BIGINT, properties VARIANT, geometry_type STRING,
    geometry_coordinates VARIANT, bbox VARIANT, ingest_date INT
"""

# The warehouse schema for SQL databases, with nested values serialized as JSON strings.
WAREHOUSE_ROWS = """
    generated BIGINT, properties STRING, geometry_type STRING,
    geometry_coordinates STRING, bbox STRING, ingest_date INT
"""

FEEDS = """
    feed_id BIGINT, api_url STRING, window_hours INT, range_start TIMESTAMP, range_end TIMESTAMP
"""

FEED_RESPONSES = """
    poll_id BIGINT, feed_id BIGINT, url STRING, window_start TIMESTAMP, window_end TIMESTAMP,
    status INT, body STRING, arrival_ts TIMESTAMP
"""

FETCH_FAULTS = "poll_id BIGINT, attempt INT, status INT"

OUTBOX_LINES = (
    "record_id BIGINT, poll_id BIGINT, pos INT, line STRING, arrival_ts TIMESTAMP"
)

PUT_FAULTS = "record_id BIGINT, send_no INT, error_code STRING"

LAKE_LINES = (
    "folder STRING, file_name STRING, line_no INT, line STRING, written_ts TIMESTAMP"
)

CATALOG_PARTITIONS = "folder STRING, registered_ts TIMESTAMP"

CATALOG_COLUMNS = "field_path STRING, data_type STRING"

LAKE_RECORDS = """
    generated BIGINT,
    properties STRUCT<
        mag: DOUBLE, place: STRING, time: BIGINT, updated: BIGINT, tz: STRING, url: STRING,
        detail: STRING, felt: BIGINT, cdi: DOUBLE, mmi: STRING, alert: STRING, status: STRING,
        tsunami: BIGINT, sig: BIGINT, net: STRING, code: STRING, ids: STRING, sources: STRING,
        types: STRING, nst: BIGINT, dmin: DOUBLE, rms: DOUBLE, gap: DOUBLE, magtype: STRING,
        type: STRING, title: STRING>,
    geometry_type STRING, geometry_coordinates ARRAY<DOUBLE>, bbox ARRAY<DOUBLE>,
    partition_0 STRING, partition_1 STRING, partition_2 STRING, partition_3 STRING
"""

RUN_EVENTS = """
    event_id BIGINT, run_id BIGINT, workflow_id BIGINT, ts TIMESTAMP, component STRING,
    name STRING, environment STRING, state STRING, errors INT
"""

HOURLY_ANSWERS = """
    feed_id BIGINT, window_start TIMESTAMP, attempt INT, status INT, body STRING,
    arrival_ts TIMESTAMP
"""

PUBLISH_FAULTS = "event_id BIGINT, attempt INT, error_code STRING"
