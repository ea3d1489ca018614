"""Passage-level deduplication: remove exact and near duplicates of passages in earlier documents.

1. Compact windows assign each passage several LSH keys, each built from one MinHash band.
2. Each passage is compared with the first occurrence of each of its keys in the corpus, so a
   passage shared by a million documents needs a linear, not quadratic, number of comparisons.
3. The first occurrence may be a false positive. Passages that share all their keys but did not
   match it are grouped by content hash, so no exact duplicate is missed.
4. Any interval of windows that still has an uncut word is compared with all other distinct earlier
   occurrences of its key, in tiles of bounded size. An occurrence is pruned only if it cannot
   extend the removed spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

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
    find_true_runs,
)
from seismolake.llm.compact_windows import signature_intervals
from seismolake.llm.words import (
    NON_SPACE,
    Words,
    mix64,
    permutation_multipliers,
    hash_ngrams,
)
from seismolake.operators.skew import salted_join, with_group_totals
from seismolake.session import Store, scratch_tables, stored

_SECTION_WORDS = 256
# A key's occurrences are hashed into blocks of roughly this size. A tile is a pair of blocks.
_BLOCK_PLACES = 2048
_SOURCES_PER_STEP = 512
# Tolerance on similarity bounds, so that floating-point error cannot prune a true duplicate.
_ROUNDING_TOLERANCE = 1e-6
_INTERVALS_SCHEMA = (
    "array<struct<key: bigint, first: int, last: int, first_section: int>>"
)
_SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint, source_id: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start", "stop", "source_id"], pa.int64()))
)
_UNRESOLVED_WINDOWS_SCHEMA = (
    "array<struct<start: bigint, content: bigint, opening: bigint>>"
)
_OCCURRENCES_SCHEMA = (
    "array<struct<key: bigint, start: int, excerpt: binary, uncut: binary>>"
)
_REPEAT_FIELDS = ("doc_id", "version", "start", "stop", "source_id")
_REPEATS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _REPEAT_FIELDS)}>>"
)


@dataclass(frozen=True)
class PassageRule:
    """Match passages of at least ``min_words`` whose shingles reach a Jaccard ``similarity``.

    Exact duplicates are always found. A window of ``min_words`` with similarity s shares a key with
    probability 1 - (1 - s ** band_hashes) ** bands, which is 0.95 at s = 0.8. A longer passage has
    many windows, and only one needs to share a key.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    band_hashes: int = 2

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    def excerpt(self, section):
        """Return the padded (start, stop) word range covering windows that start in a section."""
        start = section * _SECTION_WORDS
        return start - self.min_words, start + _SECTION_WORDS + 2 * self.min_words


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a lower integer ``doc_id``.

    Text is split on ASCII whitespace and compared with A-Z lowercased. Only a passage's words and
    their trailing whitespace are removed. Every row is returned with its original columns plus
    ``n_removed`` (a word count) and ``passages``: the ``start`` and ``stop`` word offsets of each
    removed span in the original text, and the ``source_id`` of a document it duplicates. Existing
    columns with these names are overwritten.

    Duplicates within one document, or among rows with the same ID, are kept. Null and short texts,
    and rows with a null ID, are returned unchanged.
    """
    repeats = _find_repeats(docs, rule)
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("version")
    )
    joined = rows.join(repeats, ["doc_id", "version"], "left")
    affected_text = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    cleaned = apply_arrow_udf(
        _remove_spans,
        f"struct<text: string, passages: {_SPANS_SCHEMA}>",
        affected_text,
        "spans",
    )
    n_removed = F.expr(
        "aggregate(cut.passages, 0L, (total, span) -> total + span.stop - span.start)"
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField("n_removed", n_removed)
        .withField("passages", F.col("cut.passages"))
    )
    return (
        joined.select("row", cleaned.alias("cut"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_repeats(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the duplicate ``spans`` per ``doc_id`` and text ``version``. Spans may overlap."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        "doc_id IS NOT NULL"
    )
    band_cols = [f"band_{i}" for i in range(rule.bands)]
    bands_schema = (
        f"struct<{', '.join(f'{band}: {_INTERVALS_SCHEMA}' for band in band_cols)}>"
    )
    verification_schema = (
        f"struct<spans: {_SPANS_SCHEMA}, open: {_UNRESOLVED_WINDOWS_SCHEMA}>"
    )
    with scratch_tables(docs.sparkSession) as store:
        keys = apply_arrow_udf(
            partial(_compute_band_intervals, rule, band_cols), bands_schema, "text"
        )
        keyed = store(
            texts.select("doc_id", keys.alias("keys")).select("doc_id", "keys.*")
        )
        # Process bands sequentially so that only one band's shuffle files are on disk at a time.
        shared = [
            store(_find_shared_intervals(keyed.select("doc_id", F.inline(band)), rule))
            for band in band_cols
        ]
        intervals = reduce(DataFrame.union, shared)
        bounds = F.flatten(F.collect_list(F.array("first", "last"))).alias("intervals")
        candidates = store(
            intervals.groupBy("doc_id", "source_id", "section").agg(bounds)
        )
        verification = apply_arrow_udf(
            partial(_verify_candidates_batch, rule),
            verification_schema,
            "text",
            "leads",
        )
        verified = store(
            texts.join(_with_source_excerpts(candidates, texts, rule), "doc_id")
            .select(
                "doc_id",
                F.xxhash64("text").alias("version"),
                verification.alias("verdict"),
            )
            .select("doc_id", "version", "verdict.*")
        )
        spans = verified.select("doc_id", "version", F.inline_outer("spans"))
        removals = store(
            _collect_spans_by_text(
                spans.unionByName(_find_duplicate_windows(verified, rule))
            )
        )
        occurrences = _build_occurrences(
            _find_unresolved_intervals(intervals, removals, rule, store),
            texts,
            removals,
            rule,
        )
        tile_matches = apply_arrow_udf(
            partial(_compare_tiles, rule), _REPEATS_SCHEMA, "places"
        )
        tiles = _tiles(store(_deduplicate_occurrences(store(occurrences))), store)
        additional_spans = tiles.select(tile_matches.alias("spans")).select(
            F.inline("spans")
        )
        spans = removals.select("doc_id", "version", F.inline("spans"))
        return stored(_collect_spans_by_text(spans.unionByName(additional_spans)))


def _collect_spans_by_text(spans: DataFrame) -> DataFrame:
    span = F.when(F.col("start").isNotNull(), F.struct("start", "stop", "source_id"))
    return spans.groupBy("doc_id", "version").agg(F.collect_set(span).alias("spans"))


def _find_shared_intervals(intervals: DataFrame, rule: PassageRule) -> DataFrame:
    """Return intervals whose key occurs in multiple documents, with the key's first occurrence."""
    with_source = with_group_totals(
        intervals,
        ["key"],
        "doc_id",
        "source_id < latest",
        source_id=F.min("doc_id"),
        section=F.min_by("first_section", "doc_id"),
        latest=F.max("doc_id"),
    )
    in_excerpt = F.col("last") + rule.min_words <= rule.excerpt(F.col("section"))[1]
    is_first_occurrence = (F.col("doc_id") == F.col("source_id")) & in_excerpt
    other_occurrences = with_source.where(~is_first_occurrence)
    return other_occurrences.select(
        "key", "doc_id", "source_id", "section", "first", "last"
    )


def _with_source_excerpts(
    leads: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Group candidates (``leads``) by document, adding source excerpts to all but self-matches."""
    cross_doc_candidates = leads.where("source_id < doc_id")
    required_sections = cross_doc_candidates.groupBy(
        F.col("source_id").alias("doc_id")
    ).agg(F.collect_set("section").alias("section"))
    excerpt_col = apply_arrow_udf(
        partial(_extract_excerpts, rule), "array<binary>", "text", "section"
    )
    excerpts = (
        texts.join(required_sections, "doc_id")
        .select(
            F.col("doc_id").alias("source_id"), "section", excerpt_col.alias("excerpt")
        )
        .select("source_id", F.inline(F.arrays_zip("section", "excerpt")))
    )
    with_excerpts = salted_join(
        cross_doc_candidates, excerpts, ["source_id", "section"], "doc_id"
    )
    return (
        with_excerpts.unionByName(
            leads.where("source_id = doc_id"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("source_id", "intervals", "excerpt")).alias("leads")
        )
    )


def _find_duplicate_windows(verified: DataFrame, rule: PassageRule) -> DataFrame:
    """Return unresolved windows that exactly match an unresolved window in an earlier document."""
    windows = verified.select("doc_id", "version", F.inline("open"))
    matched = with_group_totals(
        windows,
        ["content", "opening"],
        "doc_id",
        "source_id < latest",
        source_id=F.min("doc_id"),
        latest=F.max("doc_id"),
    )
    stop = (F.col("start") + rule.min_words).alias("stop")
    duplicates = matched.where("source_id < doc_id")
    return duplicates.select("doc_id", "version", "start", stop, "source_id")


def _find_unresolved_intervals(
    intervals: DataFrame, removals: DataFrame, rule: PassageRule, store: Store
) -> DataFrame:
    """Return each key's intervals up to the last document that may have undetected duplicates."""
    removed_until = F.aggregate(
        "spans",
        F.col("first").cast("bigint"),
        lambda acc, span: F.when(
            span["start"] <= acc, F.greatest(acc, span["stop"])
        ).otherwise(acc),
    )
    is_unresolved = removed_until < F.col("last") + rule.min_words
    keys = store(
        intervals.join(
            removals.select("doc_id", F.sort_array("spans").alias("spans")), "doc_id"
        )
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("earliest"),
            F.max(F.when(is_unresolved, F.col("doc_id"))).alias("latest"),
        )
        .where("earliest < latest")
    )
    return store(
        salted_join(intervals, keys, ["key"], "doc_id").where("doc_id <= latest")
    )


def _build_occurrences(
    intervals: DataFrame, texts: DataFrame, removals: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return each interval's surrounding ``excerpt`` and ``uncut`` mask (null if fully removed)."""
    doc_intervals = F.collect_list(F.struct("key", "first", "last")).alias("intervals")
    occurrences = apply_arrow_udf(
        partial(_extract_contexts, rule),
        _OCCURRENCES_SCHEMA,
        "text",
        "intervals",
        "spans",
    )
    intervals_by_doc = (
        intervals.groupBy("doc_id").agg(doc_intervals).join(removals, "doc_id")
    )
    return (
        texts.withColumn("version", F.xxhash64("text"))
        .join(intervals_by_doc, ["doc_id", "version"])
        .select("doc_id", "version", occurrences.alias("places"))
        .select("doc_id", "version", F.inline("places"))
    )


def _deduplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Keep the earliest resolved occurrence per key and excerpt, and every unresolved one."""
    is_unresolved = F.col("uncut").isNotNull()
    probe = F.when(
        is_unresolved, F.struct("doc_id", "version", "start", "uncut")
    ).alias("probe")
    earliest = occurrences.groupBy("key", "excerpt", probe).agg(
        F.min("doc_id").alias("doc_id")
    )
    return earliest.withColumn("salt", F.xxhash64("doc_id", "excerpt", "probe"))


def _tiles(occurrences: DataFrame, store: Store) -> DataFrame:
    """Group occurrences into tiles, pairing each probe with each source of its key exactly once."""
    block_counts = occurrences.groupBy("key").agg(
        F.ceil(F.count("*") / _BLOCK_PLACES).alias("blocks")
    )
    with_counts = occurrences.join(
        F.broadcast(store(block_counts.where("blocks > 1"))), "key", "left"
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    assigned = with_counts.withColumn("own", F.pmod("salt", n_blocks))
    assigned = assigned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    is_source = F.col("is_source")
    is_diagonal = F.col("own") == F.col("other")
    assigned = assigned.withColumn("is_source", F.explode(F.lit([True, False])))
    assigned = assigned.where(is_source | (F.col("probe").isNotNull() & ~is_diagonal))
    tile = F.when(is_source, F.array("own", "other")).otherwise(F.array("other", "own"))
    probe = F.when(is_diagonal | ~is_source, F.col("probe")).alias("probe")
    members = F.collect_list(F.struct("doc_id", "excerpt", "is_source", probe))
    return assigned.groupBy("key", tile).agg(members.alias("places"))


def _compute_band_intervals(
    rule: PassageRule, names: list[str], texts: pa.Array
) -> pa.Array:
    offsets, shingles = Words(texts, NON_SPACE).shingles(rule.shingle_words)
    bands = {}
    for name, multipliers in zip(
        names,
        np.split(permutation_multipliers(rule.bands * rule.band_hashes), rule.bands),
    ):
        firsts, lasts, keys = signature_intervals(
            shingles, offsets, rule.min_shingles, multipliers
        )
        doc_indices = np.searchsorted(offsets, firsts, "right") - 1
        starts = (firsts - offsets[doc_indices]).astype(np.int32)
        _, earliest, key_ids = np.unique(
            keys + mix64(doc_indices.view(np.uint64)),
            return_index=True,
            return_inverse=True,
        )
        intervals = records(
            key=keys.view(np.int64),
            first=starts,
            last=(lasts - offsets[doc_indices]).astype(np.int32),
            first_section=starts[earliest][key_ids] // _SECTION_WORDS,
        )
        bands[name] = to_list_array(np.searchsorted(firsts, offsets), intervals)
    return records(**bands)


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's word hashes. 32 bits are enough to compare passages word by word."""
    words = Words(texts, NON_SPACE)
    return np.split(words.hashes().astype(np.uint32), words.offsets[1:-1])


def _extract_excerpts(
    rule: PassageRule, texts: pa.Array, sections: pa.Array
) -> pa.Array:
    excerpts = [
        [
            word_hashes[max(start, 0) : stop].tobytes()
            for start, stop in map(rule.excerpt, doc_sections)
        ]
        for word_hashes, doc_sections in zip(_hash_words(texts), sections.to_pylist())
    ]
    return pa.array(excerpts, pa.list_(pa.binary()))


def _verify_candidates_batch(
    rule: PassageRule, texts: pa.Array, leads: pa.Array
) -> pa.Array:
    """Return each text's confirmed duplicate ``spans`` and its unresolved (``open``) windows."""
    results = [
        _verify_candidates(rule, *args) for args in zip(_hash_words(texts), leads)
    ]
    spans, starts, content_hashes, first_shingles = zip(*results)
    windows = records(
        start=np.concatenate(starts),
        content=np.concatenate(content_hashes).view(np.int64),
        opening=np.concatenate(first_shingles).view(np.int64),
    )
    windows_by_text = to_list_array(counts_to_offsets(list(map(len, starts))), windows)
    return records(spans=pa.array(spans, _SPANS_ARROW_TYPE), open=windows_by_text)


def _verify_candidates(
    rule: PassageRule, word_hashes: np.ndarray, leads: pa.ListScalar
) -> tuple:
    words = word_hashes.astype(np.uint64)
    shingles = hash_ngrams(words, rule.shingle_words)
    windows = hash_ngrams(words, rule.min_words)
    spans, matched = [], np.zeros(len(windows), bool)
    source_ids, intervals, excerpts = leads.values.flatten()
    for source_id, candidate_intervals, excerpt in zip(
        source_ids.to_pylist(), intervals, excerpts.to_pylist()
    ):
        if excerpt is None or len(excerpt) < rule.min_words * word_hashes.itemsize:
            continue
        source = np.frombuffer(excerpt, np.uint32).astype(np.uint64)
        source_windows = hash_ngrams(source, rule.min_words)
        for start, stop in _merge_padded_intervals(
            candidate_intervals.values.to_numpy(), rule.min_words
        ):
            is_exact = _is_in(windows[start:stop], source_windows)
            matched[start:stop] |= is_exact
            passages = (find_true_runs(is_exact) + [0, rule.min_words - 1]).tolist()
            if not is_exact.all():
                interval_shingles = shingles[start : stop + rule.min_shingles - 1]
                passages += _near_passages(
                    rule, interval_shingles, hash_ngrams(source, rule.shingle_words)
                )
            spans += [
                (start + first, start + end, source_id) for first, end in passages
            ]
    # A window with an exact duplicate in another document shares its key in every band.
    bounds = intervals.flatten().to_numpy()
    starts = np.flatnonzero(~matched)
    n_started = np.sort(bounds[0::2]).searchsorted(starts, "right")
    starts = starts[
        n_started - np.sort(bounds[1::2]).searchsorted(starts) >= rule.bands
    ]
    return spans, starts, windows[starts], shingles[starts]


def _extract_contexts(
    rule: PassageRule, texts: pa.Array, intervals: pa.Array, spans: pa.Array
) -> pa.Array:
    keys, firsts, lasts = intervals.flatten().flatten()
    offsets = counts_to_offsets(intervals.value_lengths().to_numpy())
    bounds = np.column_stack([firsts, lasts.to_numpy() + rule.min_words])
    starts, excerpts, masks = [], [], []
    for i, (word_hashes, removals) in enumerate(
        zip(_hash_words(texts), spans.to_pylist())
    ):
        uncut = np.ones(len(word_hashes), bool)
        for span in removals:
            uncut[span["start"] : span["stop"]] = False
        for first, stop in bounds[offsets[i] : offsets[i + 1]].tolist():
            context = slice(max(first - rule.min_words, 0), stop + rule.min_words)
            starts.append(context.start)
            excerpts.append(word_hashes[context].tobytes())
            masks.append(uncut[context].tobytes() if uncut[first:stop].any() else None)
    occurrences = records(
        key=keys,
        start=pa.array(starts, pa.int32()),
        excerpt=pa.array(excerpts, pa.binary()),
        uncut=pa.array(masks, pa.binary()),
    )
    return to_list_array(offsets, occurrences)


def _compare_tiles(rule: PassageRule, tiles: pa.Array) -> pa.Array:
    """Compare each tile's probes with earlier sources and return the additional spans to remove."""
    doc_ids, excerpts, is_source, probes = tiles.flatten().flatten()
    doc_ids = doc_ids.to_numpy()
    is_source = is_source.to_numpy(zero_copy_only=False)
    tile_ids = np.repeat(
        np.arange(len(tiles), dtype=np.uint64), tiles.value_lengths().to_numpy()
    )
    word_hashes, valid_mask = _to_padded_matrix(excerpts, np.uint32)
    valid_mask = valid_mask[:, rule.shingle_words - 1 :]
    shingles = (
        hash_ngrams(word_hashes.T.astype(np.uint64), rule.shingle_words).T
        + mix64(tile_ids)[:, None]
    )
    index = _ShingleIndex(shingles, valid_mask, is_source, doc_ids)
    min_sizes = _min_distinct_shingles(rule, index.previous, valid_mask)
    probe_rows = np.flatnonzero(probes.is_valid().to_numpy(zero_copy_only=False))
    _, versions, starts, uncut = probes.take(probe_rows).flatten()
    uncut, _ = _to_padded_matrix(uncut, bool, word_hashes.shape[1])
    matches = []
    # Prune probes that cannot match the union of all earlier sources, as no single one can match.
    for i in np.flatnonzero(
        _may_cover_uncut_words(rule, index.held_earlier[probe_rows], uncut)
    ).tolist():
        row, offset = probe_rows[i], starts[i].as_py()
        probe_key = (int(tile_ids[row]), doc_ids[row], versions[i].as_py())
        for start, stop, source in _find_additional_repeats(
            rule, index, min_sizes, row, uncut[i]
        ):
            matches.append((*probe_key, offset + start, offset + stop, doc_ids[source]))
    match_tile_ids, *fields = (
        np.array(matches, np.int64).reshape(-1, 1 + len(_REPEAT_FIELDS)).T
    )
    repeats = records(**dict(zip(_REPEAT_FIELDS, fields)))
    return to_list_array(
        match_tile_ids.searchsorted(np.arange(len(tiles) + 1)), repeats
    )


def _to_padded_matrix(
    rows: pa.Array, kind: type, width: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary ``rows`` into a zero-padded matrix and a mask of its non-padding cells."""
    rows = rows.to_pylist()
    lengths = np.array(list(map(len, rows)), np.int64) // np.dtype(kind).itemsize
    valid_mask = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(valid_mask.shape, kind)
    matrix[valid_mask] = np.frombuffer(b"".join(rows), kind)
    return matrix, valid_mask


class _ShingleIndex:
    """Inverted index from shingles to the sources that contain them.

    ``numbers`` holds one zero-padded row of shingle IDs per occurrence.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        valid_mask: np.ndarray,
        is_source: np.ndarray,
        doc_ids: np.ndarray,
    ):
        values = shingles[valid_mask]
        rows = np.nonzero(valid_mask)[0]
        order = np.argsort(values)
        sorted_ids = np.cumsum(np.append(True, np.diff(values[order]) != 0))
        self.doc_ids = doc_ids
        self.numbers = np.zeros(valid_mask.shape, np.int64)
        self.numbers.put(np.flatnonzero(valid_mask)[order], sorted_ids)
        source_mask = is_source[rows[order]]
        self.rows = rows[order][source_mask]
        self.counts = np.bincount(sorted_ids[source_mask], minlength=sorted_ids[-1] + 1)
        self.offsets = counts_to_offsets(self.counts)
        min_doc_ids = np.full(len(self.counts), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, sorted_ids[source_mask], doc_ids[self.rows])
        self.held_earlier = min_doc_ids[self.numbers] < doc_ids[:, None]
        self.previous, self.ranks = _index_shingle_repeats(self.numbers)
        self._slots = np.zeros(len(self.counts), np.int64)

    def ranks_in(self, row: int, sources: np.ndarray) -> np.ndarray:
        """Return the rank of each of the row's shingles in each source, or 0 where it is absent."""
        row_shingles = self.shingles(row)
        self._slots[row_shingles] = np.arange(1, len(row_shingles) + 1)
        slots = self._slots[self.numbers[sources]]
        columns = self._slots[row_shingles]
        self._slots[row_shingles] = 0
        ranks = np.zeros((len(sources), len(row_shingles) + 1), self.ranks.dtype)
        slots += np.arange(0, ranks.size, len(row_shingles) + 1)[:, None]
        ranks.ravel()[slots] = self.ranks[sources]
        return ranks.take(columns, axis=1)

    def shingles(self, row: int) -> np.ndarray:
        return self.numbers[row][self.numbers[row] > 0]

    def earlier_sources(self, row: int, mask: np.ndarray) -> np.ndarray:
        """Return earlier sources with any of the row's shingles in ``mask``, earliest first."""
        shingle_ids = np.unique(self.numbers[row][mask])
        rows = np.unique(
            self.rows[
                concat_ranges(self.offsets[shingle_ids], self.counts[shingle_ids])
            ]
        )
        rows = rows[self.doc_ids[rows] < self.doc_ids[row]]
        return rows[np.argsort(self.doc_ids[rows])]


def _index_shingle_repeats(shingle_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's previous position in its row and its rank among those occurring once.

    Ranks are 1-based. Both arrays hold -1 where the value is undefined.
    """
    width = shingle_ids.shape[1]
    sorted_ids, positions = np.divmod(
        np.sort(shingle_ids * width + np.arange(width)), width
    )
    rows, cols = np.nonzero((np.diff(sorted_ids) == 0) & (sorted_ids[:, 1:] > 0))
    previous = np.full(shingle_ids.shape, -1, np.int32)
    is_unique = np.ones(shingle_ids.shape, bool)
    earlier = positions[rows, cols]
    later = positions[rows, cols + 1]
    previous[rows, later] = earlier
    is_unique[rows, earlier] = is_unique[rows, later] = False
    return previous, np.where(is_unique, is_unique.cumsum(axis=1, dtype=np.int32), -1)


def _min_distinct_shingles(
    rule: PassageRule, previous: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Return each row's minimum distinct shingle count over spans long enough to be a passage."""
    window_size = rule.min_shingles
    width = valid_mask.shape[1]
    sizes = np.full(len(valid_mask), window_size)
    rows = np.flatnonzero((previous >= 0).any(axis=1))
    positions = np.arange(width)
    # A shingle counts in windows that start after its previous occurrence, up to its own position.
    first_window = np.maximum(previous[rows], positions - window_size) + 1
    first_window += width * np.arange(len(rows))[:, None]
    increments = np.bincount(first_window.ravel(), minlength=first_window.size).reshape(
        -1, width
    )
    counts = (increments.cumsum(axis=1) - positions)[:, : width - window_size + 1]
    sizes[rows] = counts.min(
        axis=1, initial=window_size, where=valid_mask[rows, window_size - 1 :]
    )
    return sizes


def _find_additional_repeats(
    rule: PassageRule,
    index: _ShingleIndex,
    min_sizes: np.ndarray,
    row: int,
    uncut: np.ndarray,
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, stop, source) for near duplicates that cover ``uncut`` words of a probe."""
    probe_shingles = index.shingles(row)
    seen_earlier = index.held_earlier[row]
    find_candidates = partial(
        _find_candidate_spans, rule, index.previous[row, : len(probe_shingles)], uncut
    )
    # If frequent shingles (e.g. boilerplate) cannot match alone, a source must share a rarer one.
    frequencies = index.counts[index.numbers[row]] * seen_earlier
    thresholds = 2 ** np.arange(int(frequencies.max()).bit_length())
    wildcard_ranks = np.where(
        frequencies[: len(probe_shingles)] >= thresholds[:, None], -1, 0
    )
    threshold_indices, starts, stops = find_candidates(
        wildcard_ranks, np.zeros_like(thresholds)
    )
    if not len(threshold_indices):
        return
    sources = index.earlier_sources(
        row, seen_earlier & (frequencies < 2 * thresholds[threshold_indices[-1]])
    )
    # The first few sources often cover everything removable, so use increasing batch sizes.
    n_processed = 0
    while n_processed < len(sources):
        batch = sources[
            n_processed : n_processed + min(3 * n_processed + 32, _SOURCES_PER_STEP)
        ]
        n_processed += len(batch)
        candidates = find_candidates(index.ranks_in(row, batch), min_sizes[batch])
        while candidates.size:
            source = batch[candidates[0, 0]]
            candidates = candidates[:, candidates[0] > candidates[0, 0]]
            for start, stop in _near_passages(
                rule, probe_shingles, index.shingles(source)
            ):
                if uncut[start:stop].any():
                    uncut[start:stop] = False
                    yield start, stop, source
                    if not _any_in_ranges(uncut, starts, stops).any():
                        return
                    candidates = candidates[:, _any_in_ranges(uncut, *candidates[1:])]


def _any_in_ranges(
    mask: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefix_sums = counts_to_offsets(mask)
    return prefix_sums[stops] > prefix_sums[starts]


def _find_candidate_spans(
    rule: PassageRule,
    previous: np.ndarray,
    uncut: np.ndarray,
    ranks: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return sources, starts and stops of a superset of the near duplicates with an ``uncut`` word.

    ``ranks`` has one row per source, as returned by :meth:`_ShingleIndex.ranks_in`. ``sizes`` gives
    a lower bound, per source, on the number of distinct shingles in any of its passages.
    """
    width = ranks.shape[1] + 1
    shared = np.zeros((len(ranks), width), bool)
    shared[:, :-1] = ranks
    run_starts, run_stops = find_true_runs(shared.ravel()).T
    sources = run_starts // width
    run_offsets = counts_to_offsets(run_stops - run_starts)
    # Each span is defined by its first and last run of shared shingles.
    min_last_run = np.maximum(
        run_stops.searchsorted(run_starts + rule.min_shingles),
        np.arange(len(run_starts)),
    )
    span_counts = np.maximum(sources.searchsorted(sources, "right") - min_last_run, 0)
    first = np.repeat(np.arange(len(run_starts)), span_counts)
    last = concat_ranges(min_last_run, span_counts)
    start_scores = run_offsets[:-1] - rule.similarity * run_starts
    slack = (run_offsets[1:] - rule.similarity * run_stops)[last] - start_scores[first]
    feasible = np.flatnonzero(slack > -_ROUNDING_TOLERANCE)
    first, last = first[feasible], last[feasible]
    starts = run_starts[first] % width
    stops = run_stops[last] % width
    spans = np.array([sources[first], starts, stops + rule.shingle_words - 1])
    n_shared = run_offsets[last + 1] - run_offsets[first]
    n_shingles = stops - starts
    if previous.max() >= 0:
        positions, (low, high) = (
            np.arange(width - 1, dtype=np.int32),
            np.int32([starts, stops])[..., None],
        )
        distinct = (previous < low) & (low <= positions) & (positions < high)
        n_shared = (distinct & shared[spans[0], :-1]).sum(axis=1)
        n_shingles = distinct.sum(axis=1)
    slack = n_shared - rule.similarity * n_shingles + _ROUNDING_TOLERANCE
    min_source_only = np.maximum(sizes[spans[0]] - n_shared, 0)
    is_candidate = (slack > rule.similarity * min_source_only) & _any_in_ranges(
        uncut, *spans[1:]
    )
    if is_candidate.any() and ranks.max() > 0:
        is_candidate &= slack > _min_gap_penalties(
            rule, ranks[shared[:, :-1]], run_offsets, first, last
        )
    return spans[:, is_candidate]


def _min_gap_penalties(
    rule: PassageRule,
    ranks: np.ndarray,
    run_offsets: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on each span's penalty for shingles found only in the source.

    Spans extend from run ``first`` to run ``last``, and ``run_offsets`` index into the ``ranks`` of
    the shared shingles. If the runs appear in the same order in the source, a gap between two adds
    to the union, unless all runs on one side of it are dropped from the intersection. Shingles
    repeated in the source have no fixed position, so they incur no penalty.
    """
    run_offsets = run_offsets - np.flatnonzero(ranks < 0).searchsorted(run_offsets)
    rank_diffs = np.diff(np.concatenate([[0], ranks[ranks > 0], [0]]))
    gap_costs = rule.similarity * np.maximum(rank_diffs[run_offsets] - 1, 0).cumsum()
    bounds = np.column_stack([first, last + 1]).ravel()
    start_costs = gap_costs - run_offsets
    stop_costs = gap_costs - np.append(run_offsets[1:], 0)
    savings = np.maximum.reduceat(start_costs, bounds)[0::2] - start_costs[first]
    savings += stop_costs[last] - np.minimum.reduceat(stop_costs, bounds)[0::2]
    order_breaks = np.flatnonzero(rank_diffs <= 0)
    in_order = order_breaks.searchsorted(
        run_offsets[first], "right"
    ) >= order_breaks.searchsorted(run_offsets[last + 1])
    return np.maximum(gap_costs[last] - gap_costs[first] - savings, 0) * in_order


def _may_cover_uncut_words(
    rule: PassageRule, shared: np.ndarray, uncut: np.ndarray
) -> np.ndarray:
    """Flag rows where a near duplicate may cover an ``uncut`` word, with no false negatives.

    A near duplicate must meet the minimum length, start and end with ``shared`` shingles, and
    contain enough of them to reach the similarity threshold.
    """
    positions = np.arange(shared.shape[1])
    scores = shared - rule.similarity
    prefix_sums = scores.cumsum(axis=1)
    running_min = np.minimum.accumulate(
        np.where(shared, prefix_sums - scores, np.inf), axis=1
    )
    last_uncut = np.maximum.accumulate(
        np.where(uncut, np.arange(uncut.shape[1]), -1), axis=1
    )
    # For each end position, find the latest start that gives a long enough span with an uncut word.
    latest_start = np.minimum(
        last_uncut[:, rule.shingle_words - 1 :], positions - rule.min_shingles + 1
    )
    slack = prefix_sums - np.take_along_axis(
        running_min, np.maximum(latest_start, 0), axis=1
    )
    return (shared & (latest_start >= 0) & (slack > -1e-9)).any(axis=1)


def _merge_padded_intervals(
    intervals: np.ndarray, margin: int
) -> Iterator[tuple[int, int]]:
    """Pad intervals, given as flattened (first, last) pairs, by ``margin`` and merge them."""
    starts = np.maximum(np.sort(intervals[0::2]) - margin, 0)
    stops = np.sort(intervals[1::2]) + 1 + margin
    breaks = np.flatnonzero(starts[1:] > stops[:-1])
    return zip([starts[0], *starts[breaks + 1]], [*stops[breaks], stops[-1]])


def _is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup.take(lookup.searchsorted(values), mode="clip") == values


def _near_passages(
    rule: PassageRule, own: np.ndarray, source: np.ndarray
) -> list[tuple[int, int]]:
    """Return the longest near-duplicate word spans that start and end with shared shingles."""
    # Map shingles to dense IDs once, so that any span's shingle set can be a boolean mask.
    distinct, shingle_ids = np.unique(
        np.concatenate([own, source]), return_inverse=True
    )
    own, source = shingle_ids[: len(own)], shingle_ids[len(own) :]
    in_source = _to_mask(source, len(distinct))
    runs = find_true_runs(in_source[own])
    run_offsets = counts_to_offsets(runs[:, 1] - runs[:, 0])
    passages = []
    covered_until = 0
    for i, start in enumerate(runs[:, 0].tolist()):
        if covered_until == runs[-1, 1] or runs[-1, 1] - start < rule.min_shingles:
            break
        stops = runs[i : i + len(source), 1]
        n_shared = run_offsets[i + 1 :][: len(stops)] - run_offsets[i]
        is_valid_stop = stops >= max(covered_until + 1, start + rule.min_shingles)
        is_candidate = is_valid_stop & (n_shared >= rule.similarity * (stops - start))
        for stop in stops[is_candidate][::-1].tolist():
            if _is_similar_to_source(
                rule, _to_mask(own[start:stop], len(distinct)), source, in_source
            ):
                passages.append((start, stop + rule.shingle_words - 1))
                covered_until = stop
                break
    return passages


def _to_mask(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices] = True
    return mask


def _is_similar_to_source(
    rule: PassageRule, in_passage: np.ndarray, source: np.ndarray, in_source: np.ndarray
) -> bool:
    """Return whether a passage and its best-matching source span meet the Jaccard threshold."""
    count = np.count_nonzero
    if count(in_passage & in_source) / count(in_passage) < rule.similarity:
        return False
    # Shared shingles add to the intersection and all others to the union, so the best span is the
    # maximum-sum subarray when they score 1 and -similarity respectively.
    prefix_sums = np.zeros(len(source) + 1)
    np.where(in_passage[source], 1, -rule.similarity).cumsum(out=prefix_sums[1:])
    running_min = np.minimum.accumulate(prefix_sums[: -rule.min_shingles])
    stop = (prefix_sums[rule.min_shingles :] - running_min).argmax() + rule.min_shingles
    start = prefix_sums[: stop - rule.min_shingles + 1].argmin()
    in_span = _to_mask(source[start:stop], len(in_passage))
    return count(in_passage & in_span) / count(in_passage | in_span) >= rule.similarity


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts, NON_SPACE)
    cleaned = []
    removals = []
    for i, (text, doc_spans) in enumerate(zip(words.texts, spans.to_pylist())):
        passages = _merge_spans(doc_spans or [])
        starts = words.starts[words.offsets[i] : words.offsets[i + 1]]
        byte_offsets = np.append(starts - words.text_starts[i], len(text))
        bounds = [
            0,
            *(
                byte_offsets[span[field]]
                for span in passages
                for field in ("start", "stop")
            ),
            None,
        ]
        remaining_text = b"".join(
            text[start:stop] for start, stop in zip(bounds[0::2], bounds[1::2])
        )
        cleaned.append(remaining_text if passages else None)
        removals.append(passages)
    cleaned_texts = pa.array(cleaned, pa.binary()).view(pa.string())
    return records(text=cleaned_texts, passages=pa.array(removals, _SPANS_ARROW_TYPE))


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent spans, keeping the lowest ``source_id`` of each group."""
    merged = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
            merged[-1]["source_id"] = min(merged[-1]["source_id"], span["source_id"])
        else:
            merged.append(span)
    return merged
