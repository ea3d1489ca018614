"""Self-join b-bit signatures by Hamming distance using multi-index hashing.

Two signatures of m chunks that differ in at most r symbols have, by the pigeonhole principle, a
chunk with at most r // m mismatches. Each chunk is therefore indexed once for every way of masking
that many symbols, which guarantees that any pair within the distance shares a bucket (Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.batches import (
    to_list_array,
    counts_to_offsets,
    apply_arrow_udf,
    concat_ranges,
    records,
)
from seismolake.operators.skew import salted_join, with_group_totals

# Takes the sketch fields as arrays plus left and right row indices; returns a mask of pairs to keep.
PairPredicate = Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray]

_PAIRS_SCHEMA = "array<struct<id: bigint, other: bigint>>"
_PAIRS_PER_STEP = 2**13


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding pairs of signatures within a maximum Hamming distance.

    A signature is ``chunks`` longs, each packing ``chunk_symbols`` symbols of ``symbol_bits`` bits.
    ``max_distance`` counts differing symbols. Large buckets are compared in tiles of about
    ``tile_rows`` by ``tile_rows`` members.
    """

    chunks: int = 20
    chunk_symbols: int = 5
    symbol_bits: int = 12
    max_distance: int = 39
    tile_rows: int = 512

    def __post_init__(self):
        if self.chunk_symbols * self.symbol_bits > 63:
            raise ValueError("A chunk must fit into 63 bits")
        if not 0 <= self.max_distance < self.chunks * self.chunk_symbols:
            raise ValueError("max_distance must be less than the number of symbols")

    def _in_symbols(self, value: int, positions) -> int:
        return sum(value << self.symbol_bits * position for position in positions)

    def _within_distance(
        self, sketches: dict, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        high_bit = 1 << self.symbol_bits - 1
        high_mask = self._in_symbols(high_bit, range(self.chunk_symbols))
        low_mask = self._in_symbols(high_bit - 1, range(self.chunk_symbols))
        diff_bits = sketches["signature"][left] ^ sketches["signature"][right]
        # The addition carries any differing bit of a symbol into that symbol's high bit.
        mismatches = (((diff_bits & low_mask) + low_mask) | diff_bits) & high_mask
        return np.bitwise_count(mismatches).sum(axis=1) <= self.max_distance

    def shared_buckets(self, signatures: DataFrame) -> DataFrame:
        """Return the shared ``buckets`` of each ``id`` whose ``signature`` collides with another.

        The ``load`` column is the total size of those buckets.
        """
        n_exact_symbols = self.chunk_symbols - self.max_distance // self.chunks
        masks = [
            self._in_symbols((1 << self.symbol_bits) - 1, positions)
            for positions in combinations(range(self.chunk_symbols), n_exact_symbols)
        ]
        entries = (
            signatures.select("id", F.posexplode("signature").alias("place", "chunk"))
            .withColumn("mask", F.explode(F.lit(masks)))
            .select("id", F.expr("xxhash64(place, mask, chunk & mask)").alias("bucket"))
        )
        collisions = with_group_totals(
            entries, ["bucket"], "id", "size > 1", size=F.count("*")
        )
        return collisions.groupBy("id").agg(
            F.collect_list("bucket").alias("buckets"), F.sum("size").alias("load")
        )

    def pairs_across_groups(
        self, members: DataFrame, *tests: PairPredicate
    ) -> DataFrame:
        """Return all (``id``, ``other``) pairs within ``max_distance`` whose ``group`` differs.

        ``members`` has ``id``, ``group``, shared ``buckets`` and a ``sketch`` that holds the
        ``signature`` and any fields read by the extra predicates in ``tests``. A bucket's largest
        group is never compared with itself, so already linked duplicates take linear time.
        """
        memberships = members.select(
            "id", "group", F.explode("buckets").alias("bucket")
        )
        entries = salted_join(
            memberships, _find_multi_group_buckets(memberships), ["bucket"], "id"
        )
        tiles = self._tiles(entries.join(members.select("id", "sketch"), "id"))
        matching_pairs = apply_arrow_udf(
            partial(_find_matching_pairs, [*tests, self._within_distance]),
            _PAIRS_SCHEMA,
            "members",
        )
        return (
            tiles.select(matching_pairs.alias("pairs"))
            .select(F.inline("pairs"))
            .distinct()
        )

    def _tiles(self, entries: DataFrame) -> DataFrame:
        """Tile each bucket's comparison matrix of all members by those outside its largest group."""
        n_rows = F.ceil(F.col("size") / self.tile_rows)
        n_columns = F.ceil((F.col("size") - F.col("main.size")) / self.tile_rows)
        row = F.pmod(F.xxhash64("id"), n_rows)
        column = F.pmod(F.xxhash64("id"), n_columns)
        in_main = F.col("group") == F.col("main.group")
        row_tiles = F.transform(
            F.sequence(F.lit(0), n_columns - 1), lambda i: F.array(row, i)
        )
        column_tiles = F.transform(
            F.sequence(F.lit(0), n_rows - 1), lambda i: F.array(i, column)
        )
        tile = F.explode(
            F.when(in_main, row_tiles).otherwise(F.array_union(row_tiles, column_tiles))
        )
        member = F.struct(
            *("sketch", "id", "group", in_main.alias("in_main")),
            (F.col("tile")[0] == row).alias("is_row"),
            ((F.col("tile")[1] == column) & ~in_main).alias("is_column"),
        )
        tiles = entries.withColumn("tile", tile).groupBy("bucket", "tile")
        return tiles.agg(F.collect_list(member).alias("members"))


def hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``id`` with the hub (``other``) of each of its ``buckets``.

    The hub is the member with the highest ``load``. Among near-duplicates it is the least modified
    one, and so the most likely to match the rest.
    """
    memberships = members.select("id", "load", F.explode("buckets").alias("bucket"))
    with_hubs = with_group_totals(
        memberships, ["bucket"], "id", other=F.max(F.struct("load", "id"))["id"]
    )
    return with_hubs.where("id != other").select("id", "other").distinct()


def _find_multi_group_buckets(memberships: DataFrame) -> DataFrame:
    """Return the ``size`` and ``main`` group of multi-group buckets, deduplicated by member set."""
    group_stats = memberships.groupBy("bucket", "group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("roster")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max(F.struct("size", "group")).alias("main"),
        F.bit_xor("roster").alias("roster"),
    )
    by_member_set = bucket_stats.where("size > main.size").groupBy(
        "roster", "size", "main"
    )
    return by_member_set.agg(F.min("bucket").alias("bucket")).drop("roster")


def _find_matching_pairs(tests: list[PairPredicate], tiles: pa.Array) -> pa.Array:
    """Return each tile's cross-group (row, column) pairs that satisfy every predicate."""
    sketch, *scalar_fields = tiles.flatten().flatten()
    sketches = {
        field.name: _as_numpy(sketch.field(field.name)) for field in sketch.type
    }
    ids, groups, in_main, is_row, is_column = map(_as_numpy, scalar_fields)
    tile_indices = tiles.value_parent_indices().to_numpy()
    rows = np.flatnonzero(is_row)
    columns = np.flatnonzero(is_column)
    starts = tile_indices[rows].searchsorted(tile_indices[columns])
    counts = tile_indices[rows].searchsorted(tile_indices[columns], "right") - starts
    split_points = np.flatnonzero(np.diff(counts_to_offsets(counts) // _PAIRS_PER_STEP))
    matches = []
    for batch in np.split(np.arange(len(columns)), split_points):
        left = rows[concat_ranges(starts[batch], counts[batch])]
        right = columns[batch].repeat(counts[batch])
        pairs = np.array([left, right])[
            :, in_main[left] | (groups[left] < groups[right])
        ]
        for predicate in tests:
            pairs = pairs[:, predicate(sketches, *pairs)]
        matches.append(pairs)
    left, right = np.concatenate(matches, axis=1)
    offsets = tile_indices[right].searchsorted(np.arange(len(tiles) + 1))
    return to_list_array(offsets, records(id=ids[right], other=ids[left]))


def _as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. Lists must be of equal length and become matrix rows."""
    if pa.types.is_list(values.type):
        return values.flatten().to_numpy().reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)
