"""Tests that compare neighbourhood aggregates to brute force, with and without skewed cells."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seismolake.operators.events import get_located_events
from seismolake.operators.pair_rules import PairRules
from seismolake.operators.proximity import Grid, Neighbourhood
from seismolake.session import materialize, session_settings
from tests.rows import make_record, records, collect_sorted_tuples

RADIUS_KM, PERIOD_MS = 10.0, 100
GRIDS = {
    "ordinary": Grid(15.0, 150),
    "crowded": Grid(60.0, 400, crowd=40, tile=5, fan_out=4),
}


def _make_events() -> list[dict]:
    """Generate co-located events, plus clusters on the antimeridian and at the North Pole."""
    rng = random.Random(11)
    positions = [(20.0, 20.0)] * 120
    positions += [
        (rng.choice([-1, 1]) * rng.uniform(179.85, 180), 0.0) for _ in range(120)
    ]
    positions += [(rng.uniform(-180, 180), rng.uniform(89.85, 90)) for _ in range(60)]
    return [
        {
            "position": position,
            "net": rng.choice("ab"),
            "code": f"{index:03}",
            "time": rng.randrange(-20, 40) * 10,
            "mag": float(rng.randrange(3)),
        }
        for index, position in enumerate(positions)
    ]


EVENTS = _make_events()


def distance_km(event: dict, other: dict) -> float:
    lon, lat, other_lon, other_lat = map(
        math.radians, (*event["position"], *other["position"])
    )
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    )
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat - other_lat) / 2) ** 2 + lon_term))
    )


def find_neighbors(event: dict) -> list[dict]:
    return [
        other
        for other in EVENTS
        if abs(event["time"] - other["time"]) <= PERIOD_MS
        and distance_km(event, other) <= RADIUS_KM
    ]


@pytest.fixture(params=list(GRIDS))
def summarise(request, spark):
    events_df = materialize(
        get_located_events(records(spark, [make_record(**event) for event in EVENTS]))
    )
    time, grid = F.col("time"), GRIDS[request.param]
    neighbourhood = Neighbourhood(
        F.lit(RADIUS_KM), time - PERIOD_MS, time + PERIOD_MS, grid
    )
    return lambda **options: replace(neighbourhood, **options).summarise(
        events_df, events_df
    )


def test_counts_neighbours_per_group(summarise):
    counts = Counter(
        (event["code"], other["net"])
        for event in EVENTS
        for other in find_neighbors(event)
    )
    expected = sorted((*pair, count) for pair, count in counts.items())
    assert (
        collect_sorted_tuples(summarise(per=F.col("net")), "code", "per", "matches")
        == expected
    )


def test_selects_best_match_with_inequality_predicate(summarise):
    rules = PairRules(where=lambda ops, probe, target: target["mag"] > probe["mag"])
    result_df = summarise(rules=rules, compared=["mag"], best=F.col("code"))
    assert collect_sorted_tuples(result_df, "code", "matches", "best") == [
        (event["code"], len(codes), min(codes))
        for event in EVENTS
        if (
            codes := [
                other["code"]
                for other in find_neighbors(event)
                if other["mag"] > event["mag"]
            ]
        )
    ]


def test_aggregates_pairwise_costs_and_weights(summarise):
    rules = PairRules(
        where=lambda ops, probe, target: probe["net"] != target["net"],
        cost=lambda ops, probe, target: ops.abs(probe["time"] - target["time"]),
        weight=lambda ops, probe, target: probe["time"] - target["time"],
    )
    result_df = summarise(rules=rules, compared=["net"], best=F.col("code"))
    assert collect_sorted_tuples(result_df, "code", "cost", "best", "total") == [
        (
            event["code"],
            *min(
                (abs(event["time"] - other["time"]), other["code"]) for other in matches
            ),
            sum(event["time"] - other["time"] for other in matches),
        )
        for event in EVENTS
        if (
            matches := [
                other for other in find_neighbors(event) if other["net"] != event["net"]
            ]
        )
    ]


TILE_RULES = {
    "plain": PairRules(),
    "inequality": PairRules(
        where=lambda ops, probe, target: target["kind"] > probe["kind"]
    ),
    "nearest in time": PairRules(
        where=lambda ops, probe, target: probe["kind"] != target["kind"],
        cost=lambda ops, probe, target: ops.abs(probe["time"] - target["time"]),
    ),
}


@pytest.mark.parametrize("rules", TILE_RULES.values(), ids=TILE_RULES)
@pytest.mark.parametrize("moments", [1, 20, 5000])
def test_bounding_box_counting_in_dense_tile_matches_brute_force(rules, moments):
    rng, size = np.random.default_rng(3), 2000
    x, y, z = rng.uniform(0, 9, (3, size))
    time = rng.integers(moments, size=size)
    kind = rng.integers(4, size=size)
    time_window = {"from_ms": time - moments // 2, "until_ms": time + moments // 2}
    point = dict(
        x=x, y=y, z=z, time=time, reach=np.full(size, 10.0), kind=kind, **time_window
    )
    ids = np.arange(size)
    tile_columns = {
        "key": ids,
        "best": ids,
        "point": pa.record_batch(point).to_struct_array(),
    }
    tile = pa.ListArray.from_arrays(
        [0, size], pa.record_batch(tile_columns).to_struct_array()
    )
    (result_batch,) = rules.compare_tiles(
        [pa.record_batch({"probes": tile, "targets": tile, "per": [0]})]
    )

    probe = {name: values[:, None] for name, values in point.items()}
    is_match = sum((probe[axis] - point[axis]) ** 2 for axis in "xyz") <= 100
    is_match &= abs(probe["time"] - time) <= moments // 2
    is_match &= rules.where(np, probe, point) if rules.where else True
    costs = np.where(
        is_match, rules.cost(np, probe, point) if rules.cost else 0, np.inf
    )
    assert result_batch.select(["key", "matches", "best", "cost"]).to_pylist() == [
        {
            "key": n,
            "matches": is_match[n].sum(),
            "best": costs[n].argmin(),
            "cost": costs[n].min(),
        }
        for n in np.flatnonzero(is_match.any(axis=1))
    ]


def test_unskewed_cells_are_compared_without_join(spark, capsys):
    events_df = materialize(
        get_located_events(records(spark, [make_record(**event) for event in EVENTS]))
    )
    time, grid = F.col("time"), GRIDS["ordinary"]
    neighbourhood = Neighbourhood(
        F.lit(RADIUS_KM), time - PERIOD_MS, time + PERIOD_MS, grid
    )
    result_df = neighbourhood.summarise(events_df, events_df)
    result_df.explain()
    assert "Join" not in capsys.readouterr().out
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        counts = collect_sorted_tuples(result_df, "code", "matches")
    assert counts == [(event["code"], len(find_neighbors(event))) for event in EVENTS]


@pytest.mark.parametrize("probe_step, target_step", [(10, 1), (1, 10)])
def test_cell_with_one_sided_skew_is_split_without_tiling(
    spark, monkeypatch, probe_step, target_step
):
    monkeypatch.delattr(Neighbourhood, "_cut_tiles")
    events_df = materialize(
        get_located_events(records(spark, [make_record(**event) for event in EVENTS]))
    )
    time, grid = F.col("time"), GRIDS["crowded"]
    rules = PairRules(weight=lambda ops, probe, target: target["time"])
    neighbourhood = Neighbourhood(
        F.lit(RADIUS_KM), time - PERIOD_MS, time + PERIOD_MS, grid, rules
    )
    input_dfs = (
        events_df.where(f"int(code) % {step} = 0") for step in (probe_step, target_step)
    )
    assert collect_sorted_tuples(
        neighbourhood.summarise(*input_dfs), "code", "matches", "total"
    ) == [
        (event["code"], len(times), sum(times))
        for event in EVENTS[::probe_step]
        if (
            times := [
                other["time"]
                for other in find_neighbors(event)
                if int(other["code"]) % target_step == 0
            ]
        )
    ]
