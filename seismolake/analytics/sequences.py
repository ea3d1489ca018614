"""Spatiotemporal clustering of events into aftershock sequences and swarms."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.geo import AXES, chord_km
from seismolake.functions.records import has_magnitude
from seismolake.functions.times import DAY_MS, HOUR_MS, floor_div
from seismolake.operators.events import EVENT_KEY, get_located_events
from seismolake.operators.graph import connected_components, find_roots
from seismolake.operators.pair_rules import PairRules
from seismolake.operators.proximity import Grid, Neighbourhood
from seismolake.operators.skew import salted_join, with_group_totals
from seismolake.session import materialize, stored

_STRONGER_EVENT_RULES = PairRules(
    where=lambda ops, event, earlier: earlier["mag"] > event["mag"]
)


def decluster(records: DataFrame, min_mag: float = 5.0) -> DataFrame:
    """Separate aftershocks from independent events using Gardner and Knopoff (1974) windows.

    Each event of at least ``min_mag`` is a candidate mainshock for later, smaller events within a
    space-time window that grows with its magnitude. An event's strongest candidate is selected.
    """
    events = materialize(get_located_events(records).where(has_magnitude()))
    mag, time = F.col("mag"), F.col("time")
    days = F.pow(
        10.0, F.when(mag < 6.5, 0.5409 * mag - 0.547).otherwise(0.032 * mag + 2.7389)
    )
    neighbourhood = Neighbourhood(
        radius_km=F.pow(10.0, 0.1238 * mag + 0.983),
        from_ms=time + 1,
        until_ms=time + F.floor(days * DAY_MS),
        grid=Grid(200.0, 256 * DAY_MS),
        rules=_STRONGER_EVENT_RULES,
        compared=["mag"],
        best=F.struct(-mag, time, F.struct(*EVENT_KEY).alias("main")),
    )
    matches = neighbourhood.summarise(events, events.where(mag >= min_mag))
    aftershocks = materialize(matches.select(*EVENT_KEY, "matches", "best.main"))
    mainshocks = aftershocks.groupBy("main.net", "main.code").agg(
        F.count("*").alias("aftershocks")
    )
    return (
        events.join(aftershocks, EVENT_KEY, "left")
        .join(mainshocks, EVENT_KEY, "left")
        .select(
            *EVENT_KEY,
            F.zeroifnull("matches").alias("claims"),
            F.col("main.net").alias("main_net"),
            F.col("main.code").alias("main_code"),
            F.zeroifnull("aftershocks").alias("aftershocks"),
        )
    )


def aftershock_trees(
    records: DataFrame, max_km: float = 20.0, max_ms: int = DAY_MS
) -> DataFrame:
    """Link each event to the latest stronger preceding event in range, and find the tree roots."""
    events = stored(get_located_events(records).where(has_magnitude()))
    time, key = F.col("time"), F.struct(*EVENT_KEY)
    neighbourhood = Neighbourhood(
        radius_km=F.lit(max_km),
        from_ms=time + 1,
        until_ms=time + max_ms,
        grid=Grid(6 * max_km, 2 * max_ms),
        rules=_STRONGER_EVENT_RULES,
        compared=["mag"],
        best=F.struct(-time, key.alias("parent")),
    )
    matches = neighbourhood.summarise(events, events)
    parents = stored(matches.select(key.alias("node"), "best.parent"))
    nodes = stored(
        events.select(key.alias("node"))
        .join(parents.hint("merge"), "node", "left")
        .join(find_roots(parents).hint("merge"), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    return with_group_totals(
        nodes.hint("merge"), ["root"], "node", tree_size=F.count("*")
    ).select(
        "node.*",
        *(
            F.col(f"{ancestor}.{key_col}").alias(f"{ancestor}_{key_col}")
            for ancestor in ("parent", "root")
            for key_col in EVENT_KEY
        ),
        F.zeroifnull("steps").alias("generation"),
        "tree_size",
    )


def density_clusters(
    records: DataFrame,
    max_km: float = 10.0,
    max_ms: int = 6 * HOUR_MS,
    min_neighbours: int = 5,
) -> DataFrame:
    """Run exact spatiotemporal DBSCAN, labelling each event as core, border or noise.

    Space and time are divided into cliques: grid cells small enough that all their events are
    neighbours (Gan and Tao, "DBSCAN Revisited", 2015). Clusters are the connected components of
    the clique graph, whose degree is bounded regardless of swarm density.
    """
    time = F.col("time")
    side_km = chord_km(F.lit(max_km)) * (0.999 / math.sqrt(len(AXES)))
    cell_indices = [
        *(F.floor(F.col(axis) / side_km) for axis in AXES),
        floor_div(time, max_ms),
    ]
    events = materialize(get_located_events(records).drop("mag"))
    neighbourhood = Neighbourhood(
        radius_km=F.lit(max_km),
        from_ms=time - max_ms,
        until_ms=time + max_ms,
        grid=Grid(6 * max_km, 4 * max_ms),
    )
    # Force a sort-merge join: Spark estimates size from the compressed source and would broadcast.
    points = materialize(
        events.join(neighbourhood.summarise(events, events).hint("merge"), EVENT_KEY)
        .select(*events.columns, F.col("matches").alias("neighbours"))
        .withColumn(
            "clique",
            F.concat_ws(":", *(index.cast("string") for index in cell_indices)),
        )
        .withColumn("is_core", F.col("neighbours") >= min_neighbours)
    )
    kind = (
        F.when(F.col("is_core"), "core")
        .when(F.isnull("cluster"), "noise")
        .otherwise("border")
    )
    cluster_ids = _assign_cluster_ids(points, neighbourhood)
    return points.join(cluster_ids.hint("merge"), EVENT_KEY, "left").select(
        *EVENT_KEY,
        "neighbours",
        kind.alias("kind"),
        F.col("cluster.net").alias("cluster_net"),
        F.col("cluster.code").alias("cluster_code"),
    )


def _assign_cluster_ids(events: DataFrame, neighbourhood: Neighbourhood) -> DataFrame:
    """Assign each core and border event a ``cluster`` id, the cluster's minimum core event key."""
    core_events = events.where("is_core")
    key = F.struct(*EVENT_KEY)
    # A core event is represented by its clique from here on; a border event keeps its own key.
    probes = events.withColumn("border", F.when(~F.col("is_core"), key))
    # Edges between cliques are symmetric, so keep only one direction.
    edges = materialize(
        replace(neighbourhood, per=F.col("clique"), key=["clique", "border"])
        .summarise(probes, core_events)
        .select("clique", F.col("per").alias("node"), "border")
        .where("border IS NOT NULL OR node < clique")
    )
    components = connected_components(
        edges.where(F.isnull("border")).select("clique", "node")
    )
    cliques = (
        core_events.groupBy(F.col("clique").alias("node"))
        .agg(F.min(key).alias("least"))
        .join(components.hint("merge"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    labelled_cliques = with_group_totals(
        cliques, ["component"], "node", cluster=F.min("least")
    )
    members = core_events.select(*EVENT_KEY, F.col("clique").alias("node")).unionByName(
        edges.where(F.isnotnull("border")).select("border.*", "node")
    )
    return (
        salted_join(members.hint("merge"), labelled_cliques, ["node"], "code")
        .groupBy(*EVENT_KEY)
        .agg(F.min("cluster").alias("cluster"))
    )
