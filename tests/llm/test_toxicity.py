"""Tests for maximal scoring segments against brute force, and the toxicity model on unseen text."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seismolake.llm import queries
from seismolake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
)
from tests.llm.corpus import DOCS_SCHEMA, make_unique_words, collect_sorted_rows, text

LABELS_SCHEMA = "doc_id bigint, toxic int"
# All test vocabulary, including these insults, is synthetic.
INSULTS = ["zorgwit", "zorgface", "vuxxer"]
NON_TOXIC_WORDS = make_unique_words("harmless", 300)


def find_maximal_scoring_segments(
    scores: list[float], start: int, stop: int
) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    spans = [
        (a, b, sum(scores[a:b]))
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    best = max(spans, key=lambda span: (span[2], span[0] - span[1]), default=None)
    if best is None or best[2] <= 0:
        return []
    return [
        *find_maximal_scoring_segments(scores, start, best[0]),
        best,
        *find_maximal_scoring_segments(scores, best[1], stop),
    ]


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3]), max_size=30))
@settings(deadline=None, database=None, max_examples=300)
def test_maximal_segments_match_brute_force(scores):
    positions = [pos for pos, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(positions, [scores[pos] for pos in positions], -1)
    assert segments == find_maximal_scoring_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(7)
    rows = []
    for doc_id in range(400):
        words = rng.choices(NON_TOXIC_WORDS, k=100) + rng.choices(
            INSULTS, k=3 * (doc_id % 8 == 0)
        )
        rows.append((doc_id, text(rng.sample(words, len(words))), int(doc_id % 8 == 0)))
    # Duplicates of a toxic document must not cause its non-toxic words to be scored as toxic.
    rows += [
        (1000 + i, text(make_unique_words("bystanders", 20), INSULTS), 1)
        for i in range(40)
    ]
    rows += [
        (2000, None, 0),
        (2001, "", 1),
        (None, "no id", 1),
        (2002, "no label", None),
    ]
    train_df = spark.createDataFrame(rows, f"{DOCS_SCHEMA}, toxic int")
    return fit_toxicity(train_df, train_df.union(train_df))


def test_finds_all_toxic_passages_in_long_document(spark, model):
    first = "Zorgwit, é vuxxer"
    second = "vuxxer zorgish ZORGFACE"
    content = (
        f"{text(NON_TOXIC_WORDS * 100)} {first} {text(NON_TOXIC_WORDS * 100)} {second}!"
    )
    scored_row = model.score(spark.createDataFrame([(1, content)], DOCS_SCHEMA)).first()
    assert [
        content[passage.start : passage.stop] for passage in scored_row.passages
    ] == [first, second]
    assert scored_row.score > 0.5


def test_drop_toxic_preserves_clean_and_edge_case_rows_with_their_columns(spark, model):
    clean_rows = [
        (None, "x"),
        (1, None),
        (1, None),
        (2, ""),
        (3, text(make_unique_words("bystanders", 20))),
    ]
    docs_df = spark.createDataFrame([*clean_rows, (4, text(INSULTS))], DOCS_SCHEMA)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "passages", "row", "found"], F.lit(9))
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == [
        (*row, 9, 9, 9, 9) for row in clean_rows
    ]


def test_fit_deduplicates_heavily_repeated_toxic_text(spark):
    rng = random.Random(11)
    common_words = NON_TOXIC_WORDS[:60]
    rows = []
    for doc_id in range(400):
        words = rng.choices(common_words, k=400) + rng.choices(
            INSULTS, k=3 * (doc_id % 4 == 0)
        )
        rows.append((doc_id, text(rng.sample(words, len(words))), int(doc_id % 4 == 0)))
    duplicate_text = text(rng.choices(common_words[:5], k=400), INSULTS[:1])
    duplicate_rows = [(1000 + i, duplicate_text, 1) for i in range(200)]
    train_dfs = [
        spark.createDataFrame(rows + duplicate_rows[:n], f"{DOCS_SCHEMA}, toxic int")
        for n in (1, 200)
    ]
    baseline_model, model_with_duplicates = (fit_toxicity(df, df) for df in train_dfs)
    docs = [(1, text(common_words[:5] * 20)), (2, text(common_words, INSULTS))]
    assert (
        collect_sorted_rows(
            drop_toxic(spark.createDataFrame(docs, DOCS_SCHEMA), model_with_duplicates)
        )
        == docs[:1]
    )
    assert model_with_duplicates.tokens == baseline_model.tokens
    for name, value in vars(baseline_model).items():
        assert getattr(model_with_duplicates, name) == pytest.approx(value)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == model


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    empty_model = fit_toxicity(
        spark.createDataFrame([], DOCS_SCHEMA), spark.createDataFrame([], LABELS_SCHEMA)
    )
    docs_df = spark.createDataFrame([(1, text(INSULTS))], DOCS_SCHEMA)
    assert 0 < empty_model.score(docs_df).first().score < 0.5
    assert empty_model.score(docs_df.limit(0)).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
