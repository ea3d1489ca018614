"""Find near-duplicate vectors by cosine similarity, prefiltering in int8 and verifying in float64.

A unit vector x is quantised as s q + e, with q in int8 and the norm of the error e known. Then
x.y <= s_x s_y q_x.q_y + |e_x| + |e_y| + |e_x| |e_y|, so pairs whose bound is below the threshold
can be pruned. Only the int8 codes are shuffled to every tile (a pair of blocks); a full vector is
sent only to tiles where it has a candidate pair. Each tile returns link counts and a spanning
forest instead of individual pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.batches import counts_to_offsets, apply_arrow_udf, records
from seismolake.operators.graph import connected_components, merge_roots
from seismolake.operators.skew import salted_join, with_group_totals
from seismolake.session import scratch_tables, stored

_QUANTIZED_VECTOR_SCHEMA = "struct<values: binary, scale: double, error: double>"
_TILE_KEY = ["length", "low", "high"]
_STRIP_ROWS, _STRIP_COLUMNS = 256, 4096
_BLOCK_VALUES = 2**21
_TILES_PER_CORE = 4
# Allows for rounding error in the bound itself, which is computed in single precision.
_ROUNDING_TOLERANCE = 1e-5


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, block_rows: int = 32_768
) -> DataFrame:
    """Cluster near-duplicate rows by the cosine similarity of their ``embedding``.

    Returns ``n_links``, ``component_id`` and ``kept`` for each integer ``vec_id``. Two vectors are
    linked if their similarity is at least ``min_cosine``, and no link is missed. ``component_id``
    is the minimum id in the connected component, and that vector is marked ``kept``. Each task
    holds two blocks, each of up to about ``block_rows`` distinct vectors and two million values.
    The cost is quadratic in the number of distinct vectors.

    Vectors that are null, zero, or contain a null or non-finite value have no links, and vectors of
    different lengths are never linked. Rows that share an id are deduplicated to their maximum
    valid vector. Rows with a null id collapse into one unlinked row. Other columns are ignored.
    """
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
        & F.exists(vector, lambda value: value != 0)
    )
    with scratch_tables(vectors.sparkSession) as store:
        vectors_by_id = vectors.groupBy("vec_id").agg(
            F.max(F.when(is_valid, vector)).alias("vector")
        )
        vectors_by_id = store(
            vectors_by_id.withColumn("digest", _digest(F.col("vector")))
        )
        distinct_vectors = store(_deduplicate_vectors(vectors_by_id, block_rows))
        links = store(_compute_tile_links(distinct_vectors, min_cosine))
        components = connected_components(links.select("id", "root")).toDF(
            "id", "component"
        )
        degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        assignments = distinct_vectors.join(degrees, "id", "left").join(
            components, "id", "left"
        )
        assignments = assignments.select(
            "digest",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
        component = F.coalesce("component", "vec_id")
        return stored(
            salted_join(
                vectors_by_id, assignments, ["digest"], "vec_id", "left"
            ).select(
                "vec_id",
                F.zeroifnull("n_links").alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash to use as the join key in place of the full vector."""
    return F.array(*(F.xxhash64(F.lit(seed), vector) for seed in range(2)))


def _deduplicate_vectors(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Return each distinct vector with its minimum ``id``, ``copies``, ``code`` and ``block``."""
    distinct_vectors = (
        vectors.where("vector IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").cast("bigint").alias("id"), F.count("*").alias("copies"))
        .withColumn("length", F.size("vector"))
    )
    n_blocks = _block_count(
        block_rows, vectors.sparkSession.sparkContext.defaultParallelism
    )
    distinct_vectors = with_group_totals(
        distinct_vectors, ["length"], "id", blocks=n_blocks
    )
    block = F.pmod(F.hash("id"), F.col("blocks"))
    return distinct_vectors.withColumns(
        {
            "block": block,
            "code": apply_arrow_udf(quantise, _QUANTIZED_VECTOR_SCHEMA, "vector"),
        }
    )


def _block_count(block_rows: int, n_cores: int) -> Column:
    """Return the fewest blocks that fit memory and use all cores, as codes shuffle once per block."""
    count = F.count("*")
    blocks_for_parallelism = F.least(
        count / _STRIP_ROWS, F.lit(math.sqrt(2 * _TILES_PER_CORE * n_cores))
    )
    return F.ceil(
        F.greatest(
            count / block_rows, F.sum("length") / _BLOCK_VALUES, blocks_for_parallelism
        )
    )


def _compute_tile_links(distinct_vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return the tile-local ``n_links`` and component ``root`` for each tile and linked ``id``."""
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")
    tiled_codes = distinct_vectors.select(
        "length", "id", "block", "code", other_block
    ).withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    candidates = tiled_codes.groupBy(_TILE_KEY).applyInArrow(
        lambda tile: _filter_candidates(tile, min_cosine),
        tiled_codes.select(*_TILE_KEY, "id").schema,
    )
    return (
        candidates.join(
            distinct_vectors.select("id", "block", "code", "copies", "vector"), "id"
        )
        .groupBy(_TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_candidates(tile, min_cosine),
            "id long, n_links long, root long",
        )
    )


def quantise(vectors: pa.Array) -> pa.Array:
    """Quantise each normalised vector to int8 ``values``, a ``scale`` and an ``error`` norm."""
    lengths = vectors.value_lengths().to_numpy()
    starts = counts_to_offsets(lengths)[:-1]
    values = np.asarray(vectors.flatten(), np.float64)
    values = (
        values / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths) * 127
    )
    codes = np.rint(values)
    scales = 1 / np.sqrt(np.add.reduceat(values**2, starts))
    return records(
        values=pa.array(
            [code.tobytes() for code in np.split(codes.astype(np.int8), starts[1:])]
        ),
        scale=scales,
        error=scales * np.sqrt(np.add.reduceat((values - codes) ** 2, starts)),
    )


def _iter_candidate_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per strip, the row indices of pairs whose upper bound meets the threshold."""
    values, scales, errors = tile["code"].combine_chunks().flatten()
    codes = np.frombuffer(b"".join(values.to_pylist()), np.int8).reshape(len(tile), -1)
    # Floating-point matrix products are fast, and exact while their sums stay small integers.
    exact_dtype = np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64
    codes, scales, errors = (
        np.asarray(array, exact_dtype) for array in (codes, scales, errors)
    )
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_indices = np.flatnonzero(blocks == low)
    high_indices = np.flatnonzero(blocks == high)
    for rows, columns in _iter_strips(low_indices, high_indices, low == high):
        bounds = codes[rows] @ codes[columns].T
        bounds *= scales[rows, None]
        bounds *= scales[columns]
        bounds += errors[columns] * (1 + errors[rows].max())
        candidates = np.flatnonzero(
            bounds >= min_cosine - _ROUNDING_TOLERANCE - errors[rows, None]
        )
        if len(candidates):
            left = rows[candidates // len(columns)]
            right = columns[candidates % len(columns)]
            dedup_mask = (left < right) | (low != high)
            yield left[dedup_mask], right[dedup_mask]


def _iter_strips(
    rows: np.ndarray, columns: np.ndarray, is_symmetric: bool
) -> Iterator[tuple]:
    """Split a matrix product into bounded strips, skipping those below the diagonal if symmetric."""
    for row_start in range(0, len(rows), _STRIP_ROWS):
        for column_start in range(
            row_start if is_symmetric else 0, len(columns), _STRIP_COLUMNS
        ):
            yield rows[row_start : row_start + _STRIP_ROWS], columns[
                column_start : column_start + _STRIP_COLUMNS
            ]


def _filter_candidates(tile: pa.Table, min_cosine: float) -> pa.Table:
    is_candidate = np.zeros(len(tile), bool)
    for left, right in _iter_candidate_pairs(tile, min_cosine):
        is_candidate[left] = is_candidate[right] = True
    return tile.select([*_TILE_KEY, "id"]).filter(is_candidate)


def _verify_candidates(tile: pa.Table, min_cosine: float) -> pa.Table:
    values = tile["vector"].combine_chunks().flatten()
    vectors = np.asarray(values, np.float64).reshape(len(tile), -1)
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _iter_candidate_pairs(tile, min_cosine):
        rows, starts = np.unique(left, return_index=True)
        candidates_by_row = zip(rows, np.split(right, starts[1:]))
        dot_products = [
            vectors[candidates] @ vectors[row] for row, candidates in candidates_by_row
        ]
        is_match = (
            np.concatenate([[], *dot_products]) / (norms[left] * norms[right])
            >= min_cosine
        )
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = merge_roots(roots, left, right)
    ids = tile["id"].to_numpy()
    return pa.table({"id": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )
