"""Tests for benchmark overlap detection against a brute-force reference."""

import random

import pytest
from pyspark.sql import functions as F

from seismolake.llm import decontamination, queries
from seismolake.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_words,
    make_unique_words,
    collect_sorted_rows,
    ngrams,
    query_sorted_rows,
    text,
    tokenize,
)

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\0-/:-`{-\x7f]+"


def brute_force_contamination(
    content: str | None, items: list[tuple], containment: float
) -> tuple:
    words = tokenize(content, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text, WORD_PATTERN)
        for window in (
            set(ngrams(item_words, min(len(item_words), 10))) if item_words else ()
        ):
            window_shingles = ngrams(list(window), min(len(window), 3))
            doc_shingles = ngrams(words, len(window_shingles[0]))
            for start in range(len(words) - len(window) + 1):
                matches = sum(
                    map(
                        tuple.__eq__,
                        window_shingles,
                        doc_shingles[start : start + len(window_shingles)],
                    )
                )
                if matches >= containment * len(window_shingles):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize(("containment", "filter_longs"), [(1.0, 2**22), (0.6, 1)])
def test_overlap_matches_brute_force_even_with_saturated_filter(
    spark, monkeypatch, containment, filter_longs
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_LONGS", filter_longs)
    rng = random.Random(4)
    question = make_unique_words("question", 25)
    items = [
        *enumerate(text(rng.choices("ab", k=size)) for size in (9, 10, 11, 14)),
        *((10, text(question)), (10, text(question)), (11, text(question[5:17]))),
        *(
            (12, "Solo"),
            (13, "one, two!"),
            (14, None),
            (15, "?!"),
            (None, "no id here"),
        ),
    ]
    texts = [
        *(text(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(40)),
        *(text(question[:size]) for size in (9, 10, 25)),
        text(replace_words(question[:12], [6], "")),
        text(make_unique_words("long", 20_000), question),
        *(
            None,
            "",
            "SOLO",
            "solo-Solo soloist",
            "one",
            "two",
            "x ONE\ntwo",
            "there: no id here",
        ),
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(2)
    result_df = benchmark_overlap(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), containment=containment
    )
    expected = [
        (i, *brute_force_contamination(content, items, containment))
        for i, content in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df.drop("text_hash")) == expected


def test_drop_contaminated_filters_rows_independently_and_preserves_columns(spark):
    clean_rows = [(None, "fine"), (1, "fine"), (2, None), (2, None)]
    docs_df = spark.createDataFrame(
        [*clean_rows, (None, "a leak"), (1, "a leak"), (1, "a leak")], DOCS_SCHEMA
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["text_hash", "n_hit", "row"], F.lit(0))
    )
    result_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, "leak")], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(*row, 0, 0, 0) for row in clean_rows]


def test_handles_empty_documents_or_benchmark(spark):
    docs_df, items_df = (
        spark.createDataFrame([(1, "some words")], schema)
        for schema in (DOCS_SCHEMA, ITEMS_SCHEMA)
    )
    assert benchmark_overlap(docs_df.limit(0), items_df).isEmpty()
    assert collect_sorted_rows(
        benchmark_overlap(docs_df, items_df.limit(0)).drop("text_hash")
    ) == [(1, 2, 0, [])]


def test_query_matches_reference_sql(spark, data_dir):
    expected = query_sorted_rows(queries.BENCHMARK_CONTAMINATION_SQL, data_dir)
    assert (
        collect_sorted_rows(queries.benchmark_contamination(spark, data_dir))
        == expected
    )
