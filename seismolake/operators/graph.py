"""Following links to any depth, in a number of passes that grows with the depth's logarithm."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.operators.skew import salted_join
from seismolake.session import materialize, scratch_tables, stored

_MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """For undirected edges in two columns, each ``node`` with the least node of its ``component``.

    That least node gets no row of its own. Nodes are strings or numbers.

    This alternates the two star operations of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The small star is done by merging all links that meet in a task. The number
    of links never grows, and a node's neighbours are never gathered in one place.
    """
    links = orient_edges(edges)
    while True:
        links = materialize(
            links.hint("rebalance", "node").mapInArrow(
                _merge_partition_edges, links.schema
            )
        )
        if is_star_forest(links):
            return links
        links = large_star(links)


def orient_edges(edges: DataFrame) -> DataFrame:
    """Undirected edges as links from the greater ``node`` to the lesser ``component``."""
    first, second = edges.columns
    return edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("node"),
        F.least(first, second).alias("component"),
    )


def large_star(links: DataFrame) -> DataFrame:
    """Move the lesser end of each link on to the least node that this end points at."""
    least = links.groupBy(F.col("node").alias("component")).agg(
        F.min("component").alias("further")
    )
    moved = salted_join(links, least, ["component"], "node", "left")
    return moved.select("node", F.coalesce("further", "component").alias("component"))


def is_star_forest(links: DataFrame) -> bool:
    """Whether every node that points at a component does so once, and none points at it."""
    ends = links.select(
        F.posexplode(F.array("component", "node")).alias("points", "node")
    )
    roles = ends.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return roles.where((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= _MAX_EDGES_IN_MEMORY:
            yield _to_stars(pa.concat_batches(held))
            held, size = [], 0
    if size:
        yield _to_stars(pa.concat_batches(held))


def _to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Point every node straight at the least node that these links connect it with."""
    nodes = pc.unique(pa.concat_arrays(links.columns)).sort()
    left, right = (pc.index_in(column, nodes).to_numpy() for column in links.columns)
    root = merge_roots(np.arange(len(nodes)), left, right)
    members = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(members), nodes.take(root[members])], schema=links.schema
    )


def merge_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each numbered node's least connected node, given those so far and further links."""
    root, left, right = root.copy(), root[left], root[right]
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return root


def find_roots(links: DataFrame) -> DataFrame:
    """For a forest of ``node`` and ``parent``, each node's ``root`` and the ``steps`` up to it.

    Roots have no row, neither in the input nor in the result. Every pass doubles the distance that
    a node has climbed, and writes only the nodes that had not reached their root before.
    """
    climbing = links.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).alias("steps"),
        F.lit(False).alias("done"),
    )
    arrived = []
    with scratch_tables(links.sparkSession) as store:
        while True:
            paths = reduce(DataFrame.unionByName, arrived, climbing)
            above = paths.select(
                F.col("node").alias("root"), F.struct("*").alias("above")
            )
            # Stored paths are far smaller than in memory, and would be taken as fit to broadcast.
            climbed = store(
                salted_join(
                    climbing.hint("merge"), above, ["root"], "node", "left"
                ).select(
                    "node",
                    F.coalesce("above.root", "root").alias("root"),
                    (F.col("steps") + F.zeroifnull("above.steps")).alias("steps"),
                    F.coalesce("above.done", F.lit(True)).alias("done"),
                )
            )
            arrived.append(climbed.where("done"))
            climbing = climbed.where(~F.col("done"))
            if climbing.isEmpty():
                return stored(reduce(DataFrame.unionByName, arrived).drop("done"))
