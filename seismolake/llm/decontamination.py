"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. If a document span must
match k of a window's n shingles, it matches at least one of any n - k + 1, so only the n - k + 1
rarest in the corpus are joined. Documents are never shuffled. A size-capped Bloom filter selects
candidate positions for the join; saturating it slows the job but does not affect the results.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.batches import to_list_array, apply_arrow_udf, records
from seismolake.llm.words import ALPHANUMERIC, Words, hash_ngrams
from seismolake.operators.skew import salted_join
from seismolake.session import scratch_tables, stored

_MAX_FILTER_LONGS = 2**22
# Each shingle sets four bits in one long. These shifts extract the bit indices from its hash.
_BLOOM_SHIFTS = (40, 46, 52, 58)
_ITEM_SCHEMA = "struct<words: array<string>, shingles: array<bigint>>"
_PROBES_SCHEMA = """struct<n_words: bigint, probes: array<
    struct<shingle: bigint, position: bigint, context_start: bigint, context: string>>>
"""


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Compute the overlap between each document (``doc_id``, ``text``) and the benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window_words`` consecutive words of an item's ``text``, or the whole item if it is shorter.
    It matches a document span of the same length that has at least the fraction ``containment`` of
    its shingles at the same offsets; 1 requires an exact match. The result has ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit`` (the number of words covered by any match) and the sorted
    distinct ``item_ids`` of the matching windows.

    Null texts have no words. Rows are evaluated independently, even if they share an id. An item
    with a null ``item_id`` counts towards ``n_hit`` but is not listed. Other columns are ignored.
    """
    if not 0 < containment <= 1 or not 0 < shingle_words <= window_words:
        raise ValueError(
            "Need 0 < containment <= 1 and 0 < shingle_words <= window_words"
        )
    with scratch_tables(docs.sparkSession) as store:
        item_windows = store(
            _build_item_windows(benchmark, window_words, shingle_words)
        )
        tokens = store(
            _explode_window_shingles(item_windows, Fraction(str(containment)))
        )
        prefixes = store(
            _select_prefix_shingles(tokens, _count_corpus_shingles(docs, tokens))
        )
        probe_col = apply_arrow_udf(
            partial(_build_probes, _build_bloom_filter(prefixes), window_words),
            _PROBES_SCHEMA,
            "text",
        )
        doc_probes = store(
            docs.select(
                "doc_id",
                F.xxhash64("text").alias("text_hash"),
                probe_col.alias("found"),
            )
            .select("doc_id", "text_hash", "found.*")
            .withColumn("row", F.monotonically_increasing_id())
        )
        matches = store(_find_window_matches(doc_probes, prefixes))
        spans = matches.groupBy("row").agg(
            F.collect_set(F.struct("start", "stop")).alias("spans")
        )
        matched_windows = matches.select("row", "words").distinct()
        matched_items = salted_join(
            matched_windows, item_windows.select("words", "item_id"), ["words"], "row"
        )
        matched_items = matched_items.groupBy("row").agg(
            F.collect_set("item_id").alias("item_ids")
        )
        return stored(
            doc_probes.join(spans.join(matched_items, "row"), "row", "left").select(
                "doc_id",
                "text_hash",
                "n_words",
                F.zeroifnull(_count_covered_words("spans")).alias("n_hit"),
                F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows in which ``benchmark_overlap`` finds a match, preserving all columns."""
    contaminated = benchmark_overlap(docs, benchmark, **options).where("n_hit > 0")
    contaminated = stored(contaminated.select("doc_id", "text_hash").distinct())
    join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        F.xxhash64(docs["text"]) == contaminated["text_hash"]
    )
    return docs.join(contaminated, join_condition, "anti")


def _build_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the ``words`` and ``shingles`` of each distinct sliding window per ``item_id``."""
    tokenized = apply_arrow_udf(
        partial(_tokenize_items, shingle_words), _ITEM_SCHEMA, "text"
    )
    items = benchmark.select("item_id", tokenized.alias("item")).select(
        "item_id", "item.*"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.slice("words", start, window_words).alias("words"),
            F.slice("shingles", start, window_words - shingle_words + 1).alias(
                "shingles"
            ),
        ),
    )
    return (
        items.where("size(words) > 0").select("item_id", F.inline(windows)).distinct()
    )


def _explode_window_shingles(
    item_windows: DataFrame, containment: Fraction
) -> DataFrame:
    """Explode distinct windows to one row per ``shingle``, with the match count ``needed``."""
    n_shingles = F.size("shingles")
    return (
        item_windows.select("words", "shingles")
        .distinct()
        .select(
            "words",
            (F.size("words") - n_shingles + 1).alias("width"),
            F.ceil(
                n_shingles.cast("bigint")
                * containment.numerator
                / containment.denominator
            ).alias("needed"),
            F.posexplode("shingles").alias("offset", "shingle"),
        )
    )


def _count_corpus_shingles(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count the corpus occurrences of each shingle that passes the benchmark's Bloom filter."""
    candidates = apply_arrow_udf(
        partial(_extract_candidate_shingles, _build_bloom_filter(tokens)),
        "array<bigint>",
        "text",
    )
    shingles = docs.select(candidates.alias("seen")).select(
        F.explode("seen").alias("shingle")
    )
    return shingles.groupBy("shingle").count()


def _select_prefix_shingles(tokens: DataFrame, shingle_counts: DataFrame) -> DataFrame:
    """Select each window's prefix: enough of its rarest shingles that any match contains one."""
    tokens_with_counts = salted_join(
        tokens, shingle_counts, ["shingle"], "words", "left"
    )
    token = F.struct(F.zeroifnull("count").alias("count"), "shingle", "offset")
    windows = tokens_with_counts.groupBy("words", "width", "needed").agg(
        F.sort_array(F.collect_list(token)).alias("by_rarity")
    )
    prefix = F.slice(
        "by_rarity", 1, (F.size("by_rarity") - F.col("needed") + 1).cast("int")
    )
    return windows.select("words", "width", "needed", F.inline(prefix)).where(
        "count > 0"
    )


def _find_window_matches(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``start`` and ``stop`` of every verified window match in each ``row``."""
    probes = doc_probes.select("row", "n_words", F.inline("probes"))
    length = F.size("words")
    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    slice_start = (start - F.col("context_start") + 1).cast("int")
    span_words = F.when(
        long_enough & in_bounds, F.slice(F.split("context", " +"), slice_start, length)
    )
    # A shingle matches wherever a run of equal words is at least as long as the shingle width.
    matches = F.aggregate(
        F.zip_with(
            span_words, "words", lambda doc_word, window_word: doc_word == window_word
        ),
        F.struct(F.lit(0).alias("streak"), F.lit(0).alias("total")),
        lambda acc, is_equal: F.struct(
            F.when(is_equal, acc.streak + 1).otherwise(0).alias("streak"),
            (
                acc.total + (is_equal & (acc.streak + 1 >= F.col("width"))).cast("int")
            ).alias("total"),
        ),
    )
    return (
        salted_join(probes, prefixes, ["shingle"], "row")
        .where(matches["total"] >= F.col("needed"))
        .select("row", "words", start.alias("start"), (start + length).alias("stop"))
    )


def _count_covered_words(spans: str) -> Column:
    """Count the words covered by the union of the spans."""
    zero = F.lit(0).cast("bigint")

    def merge_span(acc: Column, span: Column) -> Column:
        n_added = F.greatest(span.stop - F.greatest(span.start, acc.stop), zero)
        return F.struct(
            F.greatest(span.stop, acc.stop).alias("stop"),
            (acc.total + n_added).alias("total"),
        )

    initial = F.struct(zero.alias("stop"), zero.alias("total"))
    return F.aggregate(F.sort_array(spans), initial, merge_span)["total"]


def _build_bloom_filter(tokens: DataFrame) -> Broadcast:
    """Broadcast the shingle widths and a Bloom filter (at most 32 MiB) built from ``tokens``."""
    count, widths = tokens.agg(F.count("*"), F.collect_set("width")).first()
    bitset = np.zeros(min(2 << count.bit_length(), _MAX_FILTER_LONGS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {n}) & 63))" for n in _BLOOM_SHIFTS
    )
    slot = F.col("shingle").bitwiseAND(len(bitset) - 1)
    slots, masks = (
        tokens.groupBy(slot).agg(F.bit_or(F.expr(mask_sql))).toArrow().columns
    )
    bitset[slots.to_numpy()] = masks.to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(
        (widths or [1], bitset.view(np.uint64))
    )


def _apply_bloom_filter(
    bloom: Broadcast, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of shingles that pass the filter, in position order."""
    widths, bitset = bloom.value
    hashes, candidates = words.hashes(), []
    for width in widths:
        shingles = hash_ngrams(hashes, width)
        positions = np.arange(len(shingles))
        for shift in _BLOOM_SHIFTS:
            slots = bitset[(shingles & len(bitset) - 1).view(np.int64)]
            hits = np.flatnonzero(
                ((slots >> ((shingles >> shift) & 63)) & 1).astype(bool)
            )
            positions = positions[hits]
            shingles = shingles[hits]
        in_bounds = positions + width <= words.offsets[words.text_of(positions) + 1]
        candidates.append((positions[in_bounds], shingles[in_bounds].view(np.int64)))
    positions, shingles = map(np.concatenate, zip(*candidates))
    order = np.argsort(positions)
    return positions[order], shingles[order]


def _extract_candidate_shingles(bloom: Broadcast, texts: pa.Array) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)
    positions, shingles = _apply_bloom_filter(bloom, words)
    return to_list_array(np.searchsorted(positions, words.offsets), shingles)


def _build_probes(bloom: Broadcast, window_words: int, texts: pa.Array) -> pa.Array:
    """Return each candidate shingle with enough context to verify any window containing it."""
    words = Words(texts, ALPHANUMERIC)
    positions, shingles = _apply_bloom_filter(bloom, words)
    text_indices = words.text_of(positions)
    text_starts = words.offsets[text_indices]
    context_starts = np.maximum(positions - window_words + 1, text_starts)
    context_stops = np.minimum(
        positions + window_words, words.offsets[text_indices + 1]
    )
    probes = records(
        shingle=shingles,
        position=positions - text_starts,
        context_start=context_starts - text_starts,
        context=pa.array(words.cut(context_starts, context_stops), pa.binary()).view(
            pa.string()
        ),
    )
    probes_by_text = to_list_array(np.searchsorted(positions, words.offsets), probes)
    return records(n_words=words.counts, probes=probes_by_text)


def _tokenize_items(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)
    word_indices = np.arange(len(words.starts))
    word_strings = pa.array(
        words.cut(word_indices, word_indices + 1), pa.binary()
    ).view(pa.string())
    offsets, shingles = words.shingles(shingle_words)
    return records(
        words=to_list_array(words.offsets, word_strings),
        shingles=to_list_array(offsets, shingles.view(np.int64)),
    )
