"""Tests for MinHash deduplication and its Hamming join against brute-force references."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from seismolake.llm import queries
from seismolake.llm.hamming import HammingIndex
from seismolake.llm.minhash import drop_near_duplicates, near_duplicate_groups
from seismolake.session import stored
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_words,
    connected_components,
    make_unique_words,
    collect_sorted_rows,
    ngrams,
    query_sorted_rows,
    text,
    tokenize,
)


def brute_force_deduplicate(texts: dict[int, str | None]) -> list[tuple]:
    words_by_id = {doc_id: tokenize(content) for doc_id, content in texts.items()}
    shingles = {
        i: set(ngrams(words, min(5, len(words))) if words else ())
        for i, words in words_by_id.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    component_ids = connected_components(shingles, edges)
    return sorted(
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i) for i in shingles
    )


@pytest.mark.parametrize("max_distance", [5, 8])
def test_hamming_join_finds_all_pairs_within_max_distance(spark, max_distance):
    index = HammingIndex(
        3, chunk_symbols=4, symbol_bits=2, max_distance=max_distance, tile_rows=3
    )
    rng = random.Random(1)
    signatures = [rng.choices(range(4), k=12) for _ in range(120)]
    packed_rows = [
        (
            i,
            [
                sum(s << 2 * pos for pos, s in enumerate(signature[c : c + 4]))
                for c in (0, 4, 8)
            ],
        )
        for i, signature in enumerate(signatures)
    ]
    signatures_df = spark.createDataFrame(
        packed_rows, "id bigint, signature array<bigint>"
    )
    members_df = index.shared_buckets(signatures_df).join(signatures_df, "id")
    # The first 41 rows already share a group; the rest are singletons.
    members_df = members_df.withColumns(
        {"group": F.greatest("id", F.lit(40)), "sketch": F.struct("signature")}
    )
    pairs_df = index.pairs_across_groups(stored(members_df))
    assert {tuple(sorted(pair)) for pair in pairs_df.collect()} == {
        (a, b)
        for a, b in combinations(range(120), 2)
        if b > 40
        and sum(x != y for x, y in zip(signatures[a], signatures[b])) <= max_distance
    }


def test_groups_match_brute_force_near_threshold_and_on_edge_cases(spark, many_tasks):
    rng = random.Random(2)
    cluster_words = make_unique_words("a", 150)
    chain_words = make_unique_words("b", 400)
    boundary_words = make_unique_words("c", 104)
    long_doc = make_unique_words("d", 60_000)
    texts = [
        *(
            text(
                replace_words(
                    cluster_words, rng.sample(range(150), rng.randint(1, 4)), n
                )
            )
            for n in range(120)
        ),
        *(text(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *[text(make_unique_words("copy", 30))] * 70,
        *(text(boundary_words[:size]) for size in (104, 84, 67)),
        *(
            text(long_doc),
            text(long_doc[:-2000]),
            text(long_doc[:30_000], make_unique_words("tail", 30_000)),
        ),
        *(None, None, "", " \n", "Two words", "two\tWORDS ", "words two", "É", "é"),
        *("a " * 9, "a " * 7),
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs_df = spark.createDataFrame(list(texts_by_id.items()), DOCS_SCHEMA)
    result_df = near_duplicate_groups(docs_df, index=HammingIndex(tile_rows=16))
    assert collect_sorted_rows(result_df) == brute_force_deduplicate(texts_by_id)


def test_deduplication_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    duplicate_text = text(make_unique_words("same", 20))
    rows = [
        (3, duplicate_text),
        (3, duplicate_text),
        (5, duplicate_text),
        (None, duplicate_text),
        (7, None),
        (7, None),
        (8, ""),
    ]
    conflicting_columns = dict.fromkeys(
        ["row", "kept", "id", "place", "sketch"], F.lit("mine")
    )
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(conflicting_columns)
    expected = [(None, duplicate_text), (3, duplicate_text), (7, None), (8, "")]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, *["mine"] * 5) for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS_SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = query_sorted_rows(queries.NEAR_DUPLICATE_DOCUMENTS_SQL, data_dir)
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, data_dir))
        == expected
    )
