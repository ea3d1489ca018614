"""Tests for passage deduplication and its compact windows against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seismolake.llm import passages
from seismolake.llm.batches import counts_to_offsets
from seismolake.llm.compact_windows import compact_windows, signature_intervals
from seismolake.llm.passages import PassageRule, remove_repeated_passages
from seismolake.llm.words import mix64, permutation_multipliers, hash_ngrams
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_words,
    make_unique_words,
    collect_sorted_rows,
    ngrams,
    text,
    tokenize,
)

TOKENS_STRATEGY = st.lists(
    st.lists(st.integers(1, 12), max_size=40), min_size=1, max_size=4
)


@given(TOKENS_STRATEGY, st.integers(1, 9))
@settings(deadline=None, database=None)
def test_each_long_subsequence_maps_to_one_compact_window_with_its_minimum(
    texts, width
):
    ranks = np.array(sum(texts, []), np.uint32)
    offsets = counts_to_offsets(list(map(len, texts)))
    windows = list(zip(*compact_windows(ranks, offsets, width)))
    for doc_start, doc_stop in zip(offsets, offsets[1:]):
        for start in range(doc_start, doc_stop):
            for stop in range(start + width, doc_stop + 1):
                pivots = [
                    pivot
                    for left, pivot, right in windows
                    if left <= start <= pivot < stop <= right
                ]
                assert list(ranks[pivots]) == [ranks[start:stop].min()]


@given(TOKENS_STRATEGY, st.integers(1, 9))
@settings(deadline=None, database=None)
def test_window_keys_match_iff_minhashes_match(texts, width):
    tokens = mix64(np.array(sum(texts, []), np.uint64))
    offsets = counts_to_offsets(list(map(len, texts)))
    intervals = zip(
        *signature_intervals(tokens, offsets, width, permutation_multipliers(2))
    )
    keys = [
        (start, key)
        for first, last, key in intervals
        for start in range(first, last + 1)
    ]
    starts = [
        pos
        for doc_start, doc_stop in zip(offsets, offsets[1:])
        for pos in range(doc_start, doc_stop - width + 1)
    ]
    assert [start for start, _ in keys] == starts
    ranks = tokens.astype(np.uint32) * permutation_multipliers(2)[:, None]
    pairs = {
        (key, tuple(ranks[:, start : start + width].min(axis=1))) for start, key in keys
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({minhashes for _, minhashes in pairs})
    )


def test_removes_all_exact_duplicates_despite_earlier_partial_matches(
    spark, many_tasks
):
    rng = random.Random(3)
    pool = [make_unique_words(("pool", n), rng.randint(50, 52)) for n in range(25)]
    long_doc = make_unique_words("long", 30_000)
    # The first documents contain each passage with its ends trimmed, so they share most of its keys.
    texts = [
        text(make_unique_words(n, 60), passage[2:-2], make_unique_words(-n - 1, 60))
        for n, passage in enumerate(pool)
    ]
    for n in range(150):
        fillers = [
            make_unique_words((n, part), rng.randint(0, 300)) for part in range(3)
        ]
        texts.append(
            text(fillers[0], rng.choice(pool), fillers[1], pool[n % 2], fillers[2])
        )
    texts += [
        text(long_doc),
        text(long_doc[20_000:], make_unique_words("new", 5), long_doc[:700]),
        "la " * 900,
        "la " * 70,
    ]
    seen, expected = set(), []
    for content in texts:
        windows = ngrams(tokenize(content), 50)
        duplicate_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        expected.append(
            {start + offset for start in duplicate_starts for offset in range(50)}
        )
        seen.update(windows)
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    for row in remove_repeated_passages(docs_df, PassageRule(similarity=1.0)).collect():
        removed_positions = {
            pos for span in row.passages for pos in range(span.start, span.stop)
        }
        assert removed_positions == expected[row.doc_id] and row.n_removed == len(
            removed_positions
        )
        original_words = tokenize(texts[row.doc_id])
        assert tokenize(row.text) == [
            word
            for pos, word in enumerate(original_words)
            if pos not in removed_positions
        ]


def test_removes_entire_near_duplicates_and_keeps_dissimilar_or_short_passages(spark):
    passage = make_unique_words("passage", 136)
    variants = {
        1: passage,
        2: replace_words(passage, [45, 90]),
        3: [*passage[:40], "inserted", *passage[40:80]],
        4: replace_words(passage, range(5, 136, 12)),
        5: passage[:49],
    }
    rows = [
        (i, text(make_unique_words(i, 240), variant, make_unique_words(-i, 30)))
        for i, variant in variants.items()
    ]
    result_df = remove_repeated_passages(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert collect_sorted_rows(result_df.select("doc_id", "passages")) == [
        (1, []),
        (2, [(240, 376, 1)]),
        (3, [(240, 321, 1)]),
        (4, []),
        (5, []),
    ]


@pytest.mark.parametrize("block_places", [2, 2048])
def test_removes_near_duplicate_when_its_keys_first_occur_in_partial_matches(
    spark, monkeypatch, block_places
):
    monkeypatch.setattr(
        "seismolake.llm.passages._BLOCK_PLACES", block_places, raising=False
    )
    rows, expected = [], []
    for base_id in range(0, 2000, 100):
        passage = make_unique_words(("quoted", base_id), 60)
        # Each excerpt is too short to count as a duplicate, but together they cover nearly all keys.
        excerpts = [passage[start : start + 49] for start in range(12)]
        for doc_id, variant in enumerate(
            [*excerpts, passage, replace_words(passage, [30])], base_id
        ):
            rows.append(
                (
                    doc_id,
                    text(
                        make_unique_words(doc_id, 70),
                        variant,
                        make_unique_words(-doc_id - 1, 20),
                    ),
                )
            )
        expected.append((base_id + 13, [(70, 130, base_id + 12)]))
    result_df = remove_repeated_passages(spark.createDataFrame(rows, DOCS_SCHEMA))
    duplicates_df = result_df.where("n_removed > 0")
    assert collect_sorted_rows(duplicates_df.select("doc_id", "passages")) == expected


def test_preserves_edge_case_rows_and_text_around_removed_passages(spark):
    shared_passage = text(make_unique_words("shared", 60))
    unshared_passage = text(make_unique_words("own", 60))
    passage_with_context = (
        f" Héllo,\t you\n{shared_passage.replace('a', 'A')}\n\nThe  end "
    )
    unchanged_rows = [
        (None, shared_passage),
        (1, shared_passage),
        (1, shared_passage),
        (3, None),
        (4, ""),
    ]
    unchanged_rows.append((5, f"{unshared_passage} {unshared_passage}"))
    rows = [
        *unchanged_rows,
        (6, passage_with_context),
        (6, passage_with_context),
        (6, "x"),
        (7, shared_passage),
    ]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA)
    conflicting_columns = dict.fromkeys(
        ["row", "spans", "version", "cut", "passages"], F.lit("mine")
    )
    result_df = remove_repeated_passages(docs_df.withColumns(conflicting_columns))
    assert result_df.columns == ["doc_id", "text", *conflicting_columns, "n_removed"]
    cleaned_rows = [(6, " Héllo,\t you\nThe  end ")] * 2 + [(6, "x"), (7, "")]
    assert (
        collect_sorted_rows(result_df.where("row = 'mine'")["doc_id", "text"])
        == unchanged_rows + cleaned_rows
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(spark.createDataFrame([], DOCS_SCHEMA)).isEmpty()


def find_removed_positions_in_tile(texts: list[np.ndarray]) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each removed word, given word code arrays that share a key."""
    occurrences = pa.record_batch(
        {
            "doc_id": range(len(texts)),
            "excerpt": [codes.astype(np.uint32).tobytes() for codes in texts],
            "is_source": [True] * len(texts),
            "version": [0] * len(texts),
            "start": [0] * len(texts),
            "uncut": [b"\1" * len(codes) for codes in texts],
        }
    )
    probes = occurrences.select(
        ["doc_id", "version", "start", "uncut"]
    ).to_struct_array()
    members = (
        occurrences.select(range(3)).append_column("probe", probes).to_struct_array()
    )
    tile = pa.ListArray.from_arrays([0, len(texts)], members)
    (spans,) = passages._compare_tiles(PassageRule(), tile).to_pylist()
    return {
        (span["doc_id"], pos)
        for span in spans
        for pos in range(span["start"], span["stop"])
    }


@pytest.mark.parametrize("line_words, spacing, changed", [(31, 31, 1), (160, 32, 4)])
def test_skips_pairwise_verification_just_below_similarity_threshold(
    monkeypatch, line_words, spacing, changed
):
    verify_calls = []
    positions = np.arange(160) % line_words
    monkeypatch.setattr(
        passages, "_near_passages", lambda *args: verify_calls.append(args) or []
    )
    find_removed_positions_in_tile(
        [
            positions + 1000 * doc_id * (positions % spacing < changed)
            for doc_id in range(40)
        ]
    )
    assert len(verify_calls) == 0


@pytest.mark.parametrize("line_words", [7, 31, 60, 150])
def test_tile_pruning_matches_all_pairs_comparison(line_words):
    rng = np.random.default_rng(line_words)
    rule = PassageRule()
    texts = []
    for doc_id in range(30):
        codes, n_edits = (
            np.roll(np.arange(150) % line_words, doc_id % 3 * 40),
            doc_id % 5,
        )
        codes = np.insert(
            codes, rng.integers(150, size=n_edits), rng.integers(200, 999, n_edits)
        )
        texts.append(
            np.delete(codes, rng.integers(150, size=n_edits)).astype(np.uint64)
        )
    shingles = [hash_ngrams(codes, rule.shingle_words) for codes in texts]
    expected = {
        (doc_id, pos)
        for doc_id, doc_shingles in enumerate(shingles)
        for source_shingles in shingles[:doc_id]
        for span in passages._near_passages(rule, doc_shingles, source_shingles)
        for pos in range(*span)
    }
    assert expected and find_removed_positions_in_tile(texts) == expected
