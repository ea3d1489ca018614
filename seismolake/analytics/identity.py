"""Entity resolution for earthquakes reported by multiple networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.geo import AXES, distance_km
from seismolake.functions.records import known_magnitude, parse_comma_list
from seismolake.operators.events import (
    EVENT_KEY,
    get_current_events,
    get_located_events,
)
from seismolake.operators.graph import connected_components
from seismolake.operators.pair_rules import PairRules
from seismolake.operators.proximity import Grid, Neighbourhood
from seismolake.operators.skew import salted_join
from seismolake.session import materialize


def identity_groups(records: DataFrame) -> DataFrame:
    """Map every event id in ``records`` to its group of transitively linked ids."""
    event_id = F.concat("properties.net", "properties.code")
    ids = F.array_compact(F.array_append(parse_comma_list("properties.ids"), event_id))
    # Link each id to the row's minimum id to connect them all without generating every pair.
    edges = materialize(
        records.select(ids.alias("ids"))
        .select("ids", F.array_min("ids").alias("least"))
        .select(F.explode("ids").alias("node"), "least")
        .distinct()
    )
    components = connected_components(edges)
    group_sizes = components.groupBy("component").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = (
        edges.where(F.col("node") == F.col("least"))
        .join(components, "node", "left_anti")
        .withColumnRenamed("least", "component")
    )
    members = components.unionByName(roots)
    return salted_join(members, group_sizes, ["component"], "node", "left").select(
        F.col("node").alias("event_id"),
        F.col("component").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def quake_catalog(records: DataFrame) -> DataFrame:
    """Deduplicate events across networks, returning the preferred solution for each earthquake.

    Prefer reviewed solutions, then the highest station count, then the smallest event key. An
    earthquake reported by multiple networks appears only once, which avoids double counting.
    """
    solution_cols = ["time", "mag", "place", "lon", "lat", "depth"]
    sort_key = F.struct(
        ~F.col("status").eqNullSafe("reviewed"),
        -F.zeroifnull("nst"),
        F.struct(*EVENT_KEY, *solution_cols).alias("event"),
    )
    return (
        get_current_events(records, "status", "nst", *solution_cols)
        .withColumns({"event_id": F.concat(*EVENT_KEY), "mag": known_magnitude()})
        .join(identity_groups(records), "event_id")
        .groupBy(F.col("group_id").alias("quake_id"))
        .agg(
            F.min(sort_key)["event"].alias("preferred"),
            F.count("*").alias("solutions"),
            (F.max("mag") - F.min("mag")).alias("mag_spread"),
        )
        .select("quake_id", "preferred.*", "solutions", "mag_spread")
        .withColumnRenamed("time", "event_time")
    )


def cross_network_matches(
    records: DataFrame, max_km: float = 100.0, max_ms: int = 16_000
) -> DataFrame:
    """For each event with close events of other networks: their number and the nearest in time."""
    events = materialize(get_located_events(records).drop("mag"))
    time = F.col("time")
    neighbourhood = Neighbourhood(
        radius_km=F.lit(max_km),
        from_ms=time - max_ms,
        until_ms=time + max_ms,
        grid=Grid(16 * max_km, 8 * max_ms),
        rules=PairRules(
            where=lambda ops, event, other: event["net"] != other["net"],
            cost=lambda ops, event, other: ops.abs(event["time"] - other["time"]),
        ),
        compared=["net"],
        best=F.struct(*EVENT_KEY, *AXES),
    )
    return events.join(neighbourhood.summarise(events, events), EVENT_KEY).select(
        *EVENT_KEY,
        F.col("matches").alias("candidates"),
        F.col("best.net").alias("match_net"),
        F.col("best.code").alias("match_code"),
        F.col("cost").cast("bigint").alias("apart_ms"),
        distance_km(F.col("best")).alias("apart_km"),
    )
