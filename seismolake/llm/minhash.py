"""Cluster near-duplicate documents using b-bit MinHash signatures and a Hamming join.

Documents with identical shingle sets are deduplicated first. Each remaining document is compared
with the hubs of its buckets, which links most near-duplicates in linear time. Finally, the Hamming
join finds every close pair that is not yet connected. All links are verified on full shingle sets.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismolake.llm.batches import (
    to_list_array,
    matrix_to_list_array,
    counts_to_offsets,
    apply_arrow_udf,
    records,
)
from seismolake.llm.hamming import HammingIndex, hub_pairs
from seismolake.llm.words import NON_SPACE, Words, mix64, permutation_multipliers
from seismolake.operators.graph import connected_components
from seismolake.operators.skew import salted_join
from seismolake.session import Store, scratch_tables, stored

_PARITY_LONGS = 16
_SKETCH_SCHEMA = "struct<size: bigint, digest: binary, signature: array<bigint>, parity: array<bigint>>"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Cluster near-duplicate documents, given an integer ``doc_id`` and a ``text`` column.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row. Words are split
    on ASCII whitespace, with A-Z lower-cased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``similarity``; a text shorter than a shingle counts as one
    shingle. ``component_id`` is the minimum id in the connected component, and that document is
    marked ``kept``. The default ``index`` misses a pair at exactly 0.8 with a probability of 4 in a
    million; a lower ``similarity`` needs a larger ``max_distance``.

    Texts that are null or have no words are never linked. Rows with a null id are unlinked, kept
    and have no component. Rows that share an id share its links. Other columns are ignored.
    """
    threshold = Fraction(str(similarity))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    sketch = apply_arrow_udf(
        partial(_compute_sketches, shingle_words, index), _SKETCH_SCHEMA, "text"
    )
    shingles = apply_arrow_udf(
        partial(_compute_shingle_lists, shingle_words), "array<bigint>", "text"
    )
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(texts.select("id", sketch.alias("sketch")))
        is_valid = F.col("id").isNotNull() & (F.col("sketch.size") > 0)
        sketches = sketches.withColumn(
            "digest", F.when(is_valid, F.col("sketch.digest"))
        )
        distinct_sketches = store(
            sketches.where(is_valid)
            .groupBy("digest")
            .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
        )
        candidates = store(
            index.shared_buckets(distinct_sketches.select("id", "sketch.signature"))
            .join(distinct_sketches, "id")
            .join(texts.withColumn("version", F.xxhash64("text")), "id")
            .dropDuplicates(["id", "digest", "version"])
            .select("id", "buckets", "load", "sketch", shingles.alias("shingles"))
        )
        groups = _assign_groups(
            distinct_sketches, _cluster_candidates(candidates, index, threshold, store)
        )
        members = sketches.select("id", "digest", "sketch.size")
        assignments = salted_join(
            members, groups.select("digest", "group"), ["digest"], "id", "left"
        )
        return stored(
            assignments.select(
                F.col("id").alias("doc_id"),
                F.col("size").alias("n_shingles"),
                F.coalesce("group", "id").alias("component_id"),
                F.coalesce(F.col("group") == F.col("id"), F.lit(True)).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group found by ``near_duplicate_groups``, preserving all columns.

    Among rows that share an id, the one whose text sorts first is kept. All null-id rows are kept.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, **options).where("NOT kept").select("doc_id")
    )
    keyed_docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    deduplicated = (
        keyed_docs.join(duplicate_ids, "doc_id", "anti")
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))


def _cluster_candidates(
    candidates: DataFrame, index: HammingIndex, bar: Fraction, store: Store
) -> DataFrame:
    """Return the connected components formed by all verified pairs."""
    components = connected_components(
        _verify_pairs(store(hub_pairs(candidates)), candidates, bar)
    )
    members = store(
        _assign_groups(candidates.select("id", "buckets", "sketch"), components)
    )
    cross_group_pairs = store(
        index.pairs_across_groups(members, partial(_may_reach_threshold, bar))
    )
    links = store(_verify_pairs(cross_group_pairs, candidates, bar))
    return (
        components if links.isEmpty() else connected_components(components.union(links))
    )


def _assign_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("id", "group"), "id", "left")
    return joined.withColumn("group", F.coalesce("group", "id"))


def _verify_pairs(pairs: DataFrame, candidates: DataFrame, bar: Fraction) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold ``bar``."""
    shingle_sets = candidates.select("id", "shingles")
    joined = salted_join(
        pairs, shingle_sets.toDF("other", "others"), ["other"], "id"
    ).join(shingle_sets, "id")
    intersection_size = F.size(F.array_intersect("shingles", "others")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("others")
    is_similar = (
        intersection_size * (bar.numerator + bar.denominator)
        >= total_size * bar.numerator
    )
    return joined.where(is_similar).select("id", "other")


def _may_reach_threshold(
    bar: Fraction, sketches: dict, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask that is False only for pairs whose similarity is provably below ``bar``.

    Each shingle flips one parity bit, so the number of differing bits is a lower bound on the size
    of the symmetric difference.
    """
    sizes = sketches["size"]
    parities = sketches["parity"].view(np.uint64)
    parity_distance = np.bitwise_count(parities[left] ^ parities[right]).sum(
        axis=1, dtype=np.int64
    )
    min_diff = np.maximum(np.abs(sizes[left] - sizes[right]), parity_distance)
    max_diff_ratio = (1 - bar) / (1 + bar)
    return (
        min_diff * max_diff_ratio.denominator
        <= (sizes[left] + sizes[right]) * max_diff_ratio.numerator
    )


def _compute_shingle_sets(width: int, texts: pa.Array) -> list[np.ndarray]:
    offsets, shingles = Words(texts, NON_SPACE).shingles(width)
    sorted_shingles = map(np.sort, np.split(shingles, offsets[1:-1]))
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_shingles
    ]


def _compute_shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    shingle_sets = _compute_shingle_sets(width, texts)
    return to_list_array(
        counts_to_offsets(list(map(len, shingle_sets))),
        np.concatenate(shingle_sets).view(np.int64),
    )


def _compute_sketches(width: int, index: HammingIndex, texts: pa.Array) -> pa.Array:
    shingle_sets = _compute_shingle_sets(width, texts)
    sizes = np.array(list(map(len, shingle_sets)))
    shingles = np.concatenate(shingle_sets)
    return records(
        size=sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets]
        ),
        signature=matrix_to_list_array(
            _compute_signatures(shingles, sizes, index).view(np.int64)
        ),
        parity=matrix_to_list_array(
            _compute_parity_bits(shingles, sizes).view(np.int64)
        ),
    )


def _compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, index: HammingIndex
) -> np.ndarray:
    """Compute the b-bit MinHash signature of each shingle set, packed into chunks."""
    non_empty = np.flatnonzero(sizes)
    starts = counts_to_offsets(sizes)[non_empty]
    values = shingles.astype(np.uint32)
    min_hashes = np.zeros((len(sizes), index.chunks * index.chunk_symbols), np.uint64)
    for symbol, multiplier in enumerate(permutation_multipliers(min_hashes.shape[1])):
        min_hashes[non_empty, symbol] = np.minimum.reduceat(values * multiplier, starts)
    symbols = (mix64(min_hashes) >> 64 - index.symbol_bits).reshape(
        -1, index.chunks, index.chunk_symbols
    )
    shifts = np.arange(index.chunk_symbols, dtype=np.uint64) * index.symbol_bits
    return np.bitwise_or.reduce(symbols << shifts, axis=2)


def _compute_parity_bits(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    parities = np.zeros(len(sizes) * _PARITY_LONGS, np.uint64)
    row_offsets = np.repeat(np.arange(len(sizes)) * _PARITY_LONGS, sizes)
    columns = ((shingles >> 32) & _PARITY_LONGS - 1).view(np.int64)
    np.bitwise_xor.at(parities, row_offsets + columns, np.uint64(1) << (shingles >> 58))
    return parities.reshape(-1, _PARITY_LONGS)
