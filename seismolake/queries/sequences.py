"""Queries for cross-network entity resolution, aftershock sequences and swarms."""

from pyspark.sql import DataFrame, SparkSession

from seismolake.analytics import identity, sequences
from seismolake.queries import shared_sql as sql
from seismolake.sources.tables import read_table


def event_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the event IDs that networks have assigned to the same earthquake."""
    return identity.identity_groups(read_table(spark, data_dir, "lake_records"))


EVENT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE lists AS (
    SELECT DISTINCT [id FOR id IN list_append(
        [trim(piece, ' ') FOR piece IN split(coalesce(properties.ids, ''), ',')
         IF trim(piece, ' ') <> ''],
        properties.net || properties.code) IF id IS NOT NULL] AS ids
    FROM lake_records
),
links AS (SELECT DISTINCT one, other FROM lists, unnest(ids) a(one), unnest(ids) b(other)),
reached AS (
    SELECT one, other FROM links
    UNION SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT one AS event_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""


def quake_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events across networks, keeping the preferred solution for each earthquake."""
    return identity.quake_catalog(read_table(spark, data_dir, "lake_records"))


QUAKE_CATALOG_SQL = f"""
WITH {sql.CURRENT_EVENTS_CTE},
solutions AS (SELECT * REPLACE (if({sql.HAS_MAG}, mag, NULL) AS mag) FROM current_events)
SELECT group_id AS quake_id, net, code, "time" AS event_time, mag, place, lon, lat, depth,
       count(*) OVER quake AS solutions, max(mag) OVER quake - min(mag) OVER quake AS mag_spread
FROM solutions JOIN ({EVENT_IDENTITY_GROUPS_SQL}) ON event_id = net || code
WINDOW quake AS (PARTITION BY group_id)
QUALIFY row_number() OVER (PARTITION BY group_id
    ORDER BY status IS DISTINCT FROM 'reviewed', coalesce(nst, 0) DESC, net, code) = 1
"""


def cross_network_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate events across networks by proximity in time and space."""
    return identity.cross_network_matches(read_table(spark, data_dir, "lake_records"))


CROSS_NETWORK_MATCHES_SQL = f"""
WITH {sql.LOCATED_EVENTS_CTE}
SELECT a.net, a.code, count(*) OVER (PARTITION BY a.net, a.code) AS candidates,
       b.net AS match_net, b.code AS match_code, abs(a.time - b.time) AS apart_ms,
       {sql.distance_km("a", "b")} AS apart_km
FROM placed a JOIN placed b ON b.time BETWEEN a.time - 16000 AND a.time + 16000
WHERE a.net <> b.net AND apart_km <= 100
QUALIFY row_number() OVER (PARTITION BY a.net, a.code ORDER BY apart_ms, b.net, b.code) = 1
"""


def decluster_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label events as aftershocks or independent using windows scaled by mainshock magnitude."""
    return sequences.decluster(read_table(spark, data_dir, "lake_records"))


DECLUSTER_EVENTS_SQL = f"""
WITH {sql.LOCATED_EVENTS_CTE},
claimed AS (
    SELECT e.net, e.code, count(*) OVER (PARTITION BY e.net, e.code) AS claims,
           m.net AS main_net, m.code AS main_code
    FROM sized e JOIN sized m ON m.mag >= 5 AND e.time > m.time AND e.mag < m.mag
    WHERE {sql.distance_km("e", "m")} <= pow(10, 0.1238 * m.mag + 0.983)
      AND (e.time - m.time) / 86400000
          <= pow(10, if(m.mag < 6.5, 0.5409 * m.mag - 0.547, 0.032 * m.mag + 2.7389))
    QUALIFY row_number() OVER (
        PARTITION BY e.net, e.code ORDER BY m.mag DESC, m.time, m.net, m.code) = 1
),
mains AS (SELECT main_net AS net, main_code AS code, count(*) AS named FROM claimed GROUP BY ALL)
SELECT net, code, coalesce(claims, 0) AS claims, main_net, main_code,
       coalesce(named, 0) AS aftershocks
FROM sized LEFT JOIN claimed USING (net, code) LEFT JOIN mains USING (net, code)
"""


def event_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swarms and aftershock clusters with density-based spatiotemporal clustering."""
    return sequences.density_clusters(read_table(spark, data_dir, "lake_records"))


EVENT_DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.LOCATED_EVENTS_CTE},
ranked AS (SELECT *, row_number() OVER (ORDER BY net, code) AS id FROM placed),
near AS (
    SELECT a.id, b.id AS other
    FROM ranked a JOIN ranked b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
    WHERE abs(a.time - b.time) <= 21600000 AND {sql.distance_km("a", "b")} <= 10
),
counted AS (SELECT id, count(*) AS neighbours FROM near GROUP BY ALL),
near_core AS (FROM near WHERE other IN (SELECT id FROM counted WHERE neighbours >= 5)),
reached AS (
    FROM near_core
    UNION SELECT reached.id, step.other FROM reached JOIN near_core step ON step.id = reached.other
),
named AS (SELECT id, min(other) AS name FROM reached GROUP BY ALL)
SELECT ranked.net, ranked.code, neighbours,
       CASE WHEN neighbours >= 5 THEN 'core' WHEN name IS NULL THEN 'noise'
            ELSE 'border' END AS kind,
       least.net AS cluster_net, least.code AS cluster_code
FROM ranked JOIN counted USING (id) LEFT JOIN named USING (id)
LEFT JOIN ranked least ON least.id = name
"""


def aftershock_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each event through its likely parent events to the root of its aftershock sequence."""
    return sequences.aftershock_trees(read_table(spark, data_dir, "lake_records"))


AFTERSHOCK_TREES_SQL = f"""
WITH RECURSIVE {sql.LOCATED_EVENTS_CTE},
parents AS (
    SELECT e.net, e.code, p.net AS parent_net, p.code AS parent_code
    FROM sized e JOIN sized p ON p.lat BETWEEN e.lat - 0.2 AND e.lat + 0.2
    WHERE e.time - p.time BETWEEN 1 AND 86400000 AND p.mag - e.mag > 0
      AND {sql.distance_km("e", "p")} <= 20
    QUALIFY row_number() OVER (PARTITION BY e.net, e.code ORDER BY p.time DESC, p.net, p.code) = 1
),
trees AS (
    SELECT net, code, parent_net, parent_code, net AS root_net, code AS root_code, 0 AS generation
    FROM sized LEFT JOIN parents USING (net, code) WHERE parent_net IS NULL
    UNION ALL
    SELECT child.*, root_net, root_code, generation + 1
    FROM trees JOIN parents child ON child.parent_net = trees.net AND child.parent_code = trees.code
)
SELECT *, count(*) OVER (PARTITION BY root_net, root_code) AS tree_size FROM trees
"""
