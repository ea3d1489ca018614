"""End-to-end tests for the document-to-token-ID pipeline, on a corpus with injected defects."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from seismolake.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import DOCS_SCHEMA, replace_words, make_unique_words, text

CONFLICTING_COLUMNS = [
    "row",
    "score",
    "kept",
    "others",
    "passages",
    "n_removed",
    "text_hash",
    "token_ids",
]


def write_tables(
    spark,
    output_dir,
    docs: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    extra_columns = {"n_chars": F.length("text").cast("bigint")} | dict.fromkeys(
        CONFLICTING_COLUMNS, F.lit("mine")
    )
    tables = {
        "documents": spark.createDataFrame(docs, DOCS_SCHEMA).withColumns(
            extra_columns
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(10)
    vocabulary = make_unique_words("vocabulary", 400)
    passage = make_unique_words("passage", 60)
    question = make_unique_words("question", 12)
    clean_docs = {i: text(rng.choices(vocabulary, k=120)) for i in range(200)}
    clean_docs |= {
        200: text(make_unique_words("first", 80), passage),
        201: None,
        202: "",
        None: "no id",
    }
    clean_docs[203] = text(make_unique_words("long", 30_000))
    # "zorgwit" is a synthetic insult.
    toxic_docs = {
        i: " zorgwit ".join(text(rng.choices(vocabulary, k=20)) for _ in range(4))
        for i in range(300, 330)
    }
    defective_docs = {
        400: clean_docs[1],
        401: text(replace_words(clean_docs[2].split(), [60])),
        402: text(passage, make_unique_words("second", 80)),
        403: text(passage),
        404: text(make_unique_words("leak", 40), question),
    }
    labels = [(i, 0) for i in range(200)] + [(i, 1) for i in range(300, 325)]
    docs = [*(clean_docs | toxic_docs | defective_docs).items(), (0, clean_docs[0])]
    input_dir = write_tables(spark, tmp_path, docs, labels, [(1, text(question))])
    result_df = corpus_pipeline.run(spark, input_dir)

    rows = result_df.collect()
    expected = clean_docs | {402: text(make_unique_words("second", 80))}
    assert result_df.columns == [
        "doc_id",
        "text",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "n_tokens",
    ]
    assert {row.doc_id: row.text for row in rows} == expected and len(rows) == len(
        expected
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for row in rows:
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert row.token_ids == tokenizer.encode(row.text or "").ids
        assert {row[name] for name in CONFLICTING_COLUMNS[:-1]} == {"mine"}


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
