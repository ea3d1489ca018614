"""Tests for density-based clustering of an earthquake swarm dense enough to require tiling."""

import numpy as np

from seismolake.analytics.sequences import density_clusters
from seismolake.functions.times import HOUR_MS
from seismolake.session import materialize
from tests.rows import make_record, records, collect_sorted_tuples


def test_dense_swarm_clusters_match_brute_force_dbscan(spark):
    # Synthetic swarm on the equator: a dense centre and a sparse background with small clusters.
    rng = np.random.default_rng(8)
    lon = 30.3 + np.concatenate([rng.normal(0, 0.03, 2500), rng.normal(0, 2, 500)])
    time = np.concatenate([rng.normal(12, 3, 2500), rng.normal(12, 30, 500)]) * HOUR_MS
    time, codes = time.astype(int), np.array(
        [f"{index:04}" for index in range(len(lon))]
    )

    adjacency = np.radians(np.abs(lon[:, None] - lon)) * 6371 <= 10
    adjacency &= np.abs(time[:, None] - time) <= 6 * HOUR_MS
    is_core = adjacency.sum(axis=1) >= 5
    noise_label = len(codes)
    labels = np.where(is_core, np.arange(noise_label), noise_label)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = np.where(adjacency & is_core, labels, noise_label).min(axis=1)
    kinds = np.where(is_core, "core", np.where(labels < noise_label, "border", "noise"))
    assert len(set(labels)) > 5 and len(set(kinds)) == 3

    swarm = [
        make_record(code, (x, 0.0), time=t)
        for code, x, t in zip(codes.tolist(), lon, time)
    ]
    clustered_df = density_clusters(records(spark, swarm))
    assert collect_sorted_tuples(
        clustered_df, "code", "neighbours", "kind", "cluster_code"
    ) == list(zip(codes, adjacency.sum(axis=1), kinds, np.append(codes, None)[labels]))


def test_events_are_not_broadcast_despite_small_size_estimate(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(
        "seismolake.analytics.sequences.materialize", explain_and_materialize
    )
    density_clusters(records(spark, [make_record(str(index)) for index in range(6)]))
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
