"""Tests for near-duplicate vector detection against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seismolake.llm import queries
from seismolake.llm.embeddings import (
    _iter_candidate_pairs,
    near_duplicate_vectors,
    quantise,
)
from tests.llm.corpus import connected_components, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_deduplicate(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return sorted(
        (i, n - 1, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    )


def test_quantisation_error_equals_distance_from_unit_vector():
    vectors = np.random.default_rng(1).standard_cauchy((50, 24))
    for vector, code in zip(vectors, quantise(pa.array(list(vectors))).to_pylist()):
        dequantised = np.frombuffer(code["values"], np.int8) * code["scale"]
        assert np.isclose(
            np.linalg.norm(vector / np.linalg.norm(vector) - dequantised), code["error"]
        )


def test_links_match_brute_force_near_threshold(spark, many_tasks):
    rng = np.random.default_rng(2)
    boundary_vectors = []
    for cosine in 0.95 + np.array([1e-9, -1e-9, 1e-4, -1e-4] * 20):
        base, orthogonal = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
        boundary_vectors += [
            base,
            7 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal),
        ]
    cluster = rng.normal(size=16) + 0.25 * rng.normal(size=(200, 16))
    arc = [[np.cos(angle), np.sin(angle), *[0] * 14] for angle in np.arange(0, 6, 0.3)]
    vectors = np.vstack([boundary_vectors, cluster, arc, [cluster[0]] * 150])
    ids = (rng.permutation(len(vectors)) - 100).tolist()
    vectors_df = spark.createDataFrame(list(zip(ids, vectors.tolist())), VECTORS_SCHEMA)
    assert collect_sorted_rows(
        near_duplicate_vectors(vectors_df, block_rows=50)
    ) == brute_force_deduplicate(ids, vectors)


@pytest.mark.parametrize("high", [0, 1])
def test_multi_batch_tile_yields_each_candidate_pair_once(high):
    base_vectors = np.random.default_rng(3).normal(size=(4500, 64))
    n_rows = 2 * len(base_vectors)
    tile = pa.table(
        {
            "code": quantise(pa.array([*base_vectors, *base_vectors[::-1]])),
            "block": np.repeat([0, high], len(base_vectors)),
            "low": [0] * n_rows,
            "high": [high] * n_rows,
        }
    )
    pairs = sorted(
        pair for batch in _iter_candidate_pairs(tile, 0.95) for pair in zip(*batch)
    )
    assert pairs == [(row, n_rows - 1 - row) for row in range(len(base_vectors))]


def test_invalid_vectors_and_mismatched_dimensions_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])], VECTORS_SCHEMA
    )
    result_df = near_duplicate_vectors(
        vectors_df.withColumns(dict.fromkeys(["vector", "kept"], F.lit(1)))
    )
    singletons = [(i, 0, i, True) for i in [None, *range(len(invalid_vectors))]]
    assert collect_sorted_rows(result_df) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


def test_supports_tinyint_vectors(spark):
    rows = [(1, [-128, 0]), (2, [-127, 1]), (3, [127, 0])]
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<tinyint>")
    assert collect_sorted_rows(
        near_duplicate_vectors(vectors_df)["vec_id", "n_links"]
    ) == [(1, 1), (2, 1), (3, 0)]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    vectors_df = queries.read_corpus_table(spark, data_dir, "embeddings")
    ids, vectors = zip(*vectors_df.select("vec_id", "embedding").collect())
    result_df = queries.near_duplicate_embeddings(spark, data_dir)
    assert collect_sorted_rows(result_df) == brute_force_deduplicate(
        ids, np.array(vectors)
    )
