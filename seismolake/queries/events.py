"""Queries for event revision history and seismic activity aggregates."""

from pyspark.sql import DataFrame, SparkSession

from seismolake.analytics import activity, revisions
from seismolake.plans.export import describe_export, export_geojson
from seismolake.queries import shared_sql as sql
from seismolake.queries.workspace import Workspace
from seismolake.sources.tables import read_table


def event_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each event."""
    return revisions.event_table(read_table(spark, data_dir, "lake_records"))


EVENT_CURRENT_SQL = f"""
WITH {sql.CURRENT_EVENTS_CTE}
SELECT net, code, "time" AS event_time, updated, generated, mag, status, place, lon, lat, depth,
       reports, first_generated
FROM current_events JOIN (
    SELECT net, code, count(*) AS reports, min(generated) AS first_generated
    FROM reports GROUP BY ALL
) USING (net, code)
"""


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event revision history with validity intervals (SCD Type 2) and read it back."""
    workspace = Workspace(spark, data_dir)
    return workspace.store(
        revisions.revision_history(workspace.input("lake_records")), "history"
    )


EVENT_HISTORY_SQL = f"""
WITH {sql.REPORTS_CTE},
revisions AS (
    SELECT *, min(generated) OVER (PARTITION BY net, code, updated) AS first_generated
    FROM reports WHERE updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY net, code, updated
        ORDER BY generated DESC, mag DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT net, code, updated, (row_number() OVER event)::INTEGER AS revision_no,
       lead(updated) OVER event AS valid_to, first_generated, mag, status,
       mag - lag(mag) OVER event AS mag_change
FROM revisions WINDOW event AS (PARTITION BY net, code ORDER BY updated)
"""


def event_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of each network's event statistics."""
    return revisions.daily_snapshots(read_table(spark, data_dir, "lake_records"))


EVENT_DAILY_SNAPSHOTS_SQL = f"""
WITH {sql.REPORTS_CTE},
dated AS (SELECT *, epoch_ms(generated)::DATE AS polled_day FROM reports),
known AS (
    SELECT *, min(polled_day) OVER (PARTITION BY net, code) AS first_day
    FROM dated JOIN (SELECT DISTINCT polled_day AS snapshot_day FROM dated)
        ON polled_day <= snapshot_day
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, net, code ORDER BY
        updated DESC NULLS LAST, generated DESC, mag DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT snapshot_day, net, count(*) AS events,
       count(*) FILTER (first_day = snapshot_day) AS new_events,
       count(*) FILTER (status = 'reviewed') AS reviewed, max(mag) AS max_mag
FROM known GROUP BY ALL
"""


def report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the latency from event time to first report, per network."""
    return revisions.report_latency(read_table(spark, data_dir, "lake_records"))


REPORT_LATENCY_SQL = f"""
WITH {sql.REPORTS_CTE},
networks AS (
    SELECT net, count(*) AS events, list_sort(list(latency)) AS sorted
    FROM (SELECT net, code, min(generated - "time") AS latency FROM reports GROUP BY ALL)
    WHERE latency IS NOT NULL GROUP BY ALL
)
SELECT net, events, sorted[(events * 50 + 99) // 100] AS p50_ms,
       sorted[(events * 90 + 99) // 100] AS p90_ms, sorted[(events * 99 + 99) // 100] AS p99_ms,
       sorted[events] AS max_ms, len([ms FOR ms IN sorted IF ms > 3600000]) AS over_one_hour
FROM networks
"""


def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current events as paginated GeoJSON and return an index of the pages."""
    workspace = Workspace(spark, data_dir)
    export_geojson(workspace.input("lake_records"), workspace.path("export"))
    return describe_export(spark, workspace.path("export"))


GEOJSON_EXPORT_SQL = f"""
WITH {sql.LOCATED_EVENTS_CTE},
numbered AS (
    SELECT *, epoch_ms("time")::DATE AS event_day,
           row_number() OVER (PARTITION BY event_day ORDER BY "time", net, code) - 1 AS place
    FROM placed
)
SELECT event_day, (place // 200)::INTEGER AS page_no, count(*) AS features,
       arg_min(net || code, place) AS first_id, arg_max(net || code, place) AS last_id,
       min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north
FROM numbered GROUP BY ALL
"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and magnitudes by day, network and event type, with subtotals."""
    return activity.activity_rollup(read_table(spark, data_dir, "lake_records"))


ACTIVITY_ROLLUP_SQL = f"""
WITH {sql.CURRENT_EVENTS_CTE}
SELECT 3 - bit_count(grouping(event_day, net, event_type))::INTEGER AS grain, event_day, net,
       event_type, count(*) AS events, count(known) AS with_mag, avg(known) AS mean_mag,
       max(known) AS max_mag
FROM (SELECT epoch_ms("time")::DATE AS event_day, net, type AS event_type,
             if({sql.HAS_MAG}, mag, NULL) AS known
      FROM current_events WHERE "time" IS NOT NULL)
GROUP BY ROLLUP (event_day, net, event_type) HAVING count(*) > 0
"""


def strongest_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five events by magnitude in each region."""
    return activity.strongest_by_region(read_table(spark, data_dir, "lake_records"))


STRONGEST_BY_REGION_SQL = f"""
WITH {sql.CURRENT_EVENTS_CTE}
SELECT lower(trim(split(place, ',')[-1], ' ')) AS region,
       (row_number() OVER (PARTITION BY region ORDER BY mag DESC, net, code))::INTEGER AS rank_no,
       net, code, mag, "time" AS event_time, count(*) OVER (PARTITION BY region) AS region_events
FROM current_events WHERE {sql.HAS_MAG} AND region <> '' QUALIFY rank_no <= 5
"""


def activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by grid cell at three zoom levels."""
    return activity.activity_grid(read_table(spark, data_dir, "lake_records"))


ACTIVITY_GRID_SQL = f"""
WITH {sql.CURRENT_EVENTS_CTE}
SELECT zoom, floor(lon / size)::INTEGER AS cell_x, floor(lat / size)::INTEGER AS cell_y,
       count(*) AS events, max(mag) FILTER ({sql.HAS_MAG}) AS max_mag, avg(depth) AS mean_depth
FROM current_events, (VALUES (0, 8.0), (1, 2.0), (2, 0.5)) zooms(zoom, size)
WHERE {sql.HAS_LOCATION} GROUP BY ALL
"""


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of events that have each product type, per network."""
    return activity.product_coverage_by_network(
        read_table(spark, data_dir, "lake_records")
    )


PRODUCT_COVERAGE_SQL = f"""
WITH {sql.CURRENT_EVENTS_CTE}
SELECT net, product, count(DISTINCT code) AS events, net_events, events / net_events AS share
FROM (SELECT net, code, trim(unnest(split(types, ',')), ' ') AS product FROM current_events)
JOIN (SELECT net, count(*) AS net_events FROM current_events GROUP BY ALL) USING (net)
WHERE product <> '' GROUP BY net, product, net_events
"""


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-network magnitude-frequency distribution, completeness magnitude and b-values."""
    return activity.magnitude_frequency(read_table(spark, data_dir, "lake_records"))


MAGNITUDE_FREQUENCY_SQL = f"""
WITH {sql.CURRENT_EVENTS_CTE},
quakes AS (
    SELECT net, floor(10 * mag + 0.5)::INTEGER AS mag_bin FROM current_events
    WHERE type = 'earthquake' AND {sql.HAS_MAG}
),
bins AS (SELECT net, mag_bin, count(*) AS events FROM quakes GROUP BY ALL)
SELECT bins.net, bins.mag_bin, events, count(*) AS at_least,
       10 / (ln(10) * (avg(quakes.mag_bin) - bins.mag_bin + 0.5)) AS b_value,
       row_number() OVER (PARTITION BY bins.net ORDER BY events DESC, bins.mag_bin) = 1 AS is_peak
FROM bins JOIN quakes ON quakes.net = bins.net AND quakes.mag_bin >= bins.mag_bin GROUP BY 1, 2, 3
"""


def moment_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative seismic moment and inter-event times for each network."""
    return activity.moment_release(read_table(spark, data_dir, "lake_records"))


MOMENT_RELEASE_SQL = f"""
WITH {sql.CURRENT_EVENTS_CTE}
SELECT net, code, "time" AS event_time, row_number() OVER network AS event_no,
       pow(10, 1.5 * mag + 9.1) AS moment, sum(moment) OVER network AS total_moment,
       "time" - lag("time") OVER network AS wait_ms
FROM current_events WHERE "time" IS NOT NULL AND {sql.HAS_MAG}
WINDOW network AS (PARTITION BY net ORDER BY "time", code)
"""


def rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours when a grid cell's event rate far exceeds its trailing 24-hour average."""
    return activity.rate_anomalies(read_table(spark, data_dir, "lake_records"))


RATE_ANOMALIES_SQL = f"""
WITH {sql.LOCATED_EVENTS_CTE},
hourly AS (
    SELECT floor(lon)::INTEGER AS cell_x, floor(lat)::INTEGER AS cell_y,
           date_trunc('hour', epoch_ms("time")) AS hour_start, count(*) AS events
    FROM placed GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(events), 0)::BIGINT FROM hourly past
        WHERE past.cell_x = now.cell_x AND past.cell_y = now.cell_y
          AND past.hour_start < now.hour_start
          AND past.hour_start >= now.hour_start - INTERVAL 24 HOURS
    ) AS previous_events
    FROM hourly now WHERE events >= 3
)
SELECT * FROM compared WHERE 24 * events > 5 * previous_events
"""
