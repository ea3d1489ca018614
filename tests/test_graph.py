"""Tests for connected components and root lookup with edges spread across many partitions."""

import random
from itertools import pairwise

from seismolake.operators.graph import connected_components, find_roots
from tests.rows import table, collect_sorted_tuples


def test_chains_stars_and_cycles_each_form_one_component(spark, many_tasks):
    # The last two prefix characters sort differently by code point than in UTF-16.
    rng = random.Random(5)
    nodes = [f"{rng.choice('aZé￮🌋')}{i}" for i in range(1600)]
    rng.shuffle(nodes)
    chain = nodes[:1000]
    spokes = [*nodes[1000:1500], "🌋🌋"]
    cycle = nodes[1500:]
    edges = [
        *pairwise(chain),
        *(("🌋🌋", spoke) for spoke in spokes),
        *pairwise([*cycle, cycle[0]]),
        *[("🌋", "￮")] * 2,
    ]
    edges_df = table(spark, "a STRING, b STRING", [{"a": a, "b": b} for a, b in edges])
    components = (chain, spokes, cycle, ["🌋", "￮"])
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_finds_roots_at_any_depth(spark, many_tasks):
    edges_df = spark.range(1, 200).selectExpr(
        "id AS node", "if(id < 70, id - 1, -1) AS parent"
    )
    assert collect_sorted_tuples(find_roots(edges_df)) == [
        (node, 0, node) if node < 70 else (node, -1, 1) for node in range(1, 200)
    ]
