"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismolake.llm import queries
from seismolake.llm.bpe import BytePairCodec
from tests.llm.corpus import DOCS_SCHEMA, collect_sorted_rows


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark, queries.TOKENIZER_FILE)


def test_edge_case_texts_match_reference_ids_and_round_trip(spark, codec, library):
    rng = random.Random(5)
    code_points = [chr(n) for n in range(0x34000) if not 0xD800 <= n < 0xE000]
    alphabets = (
        "ab",
        "etaoin",
        "-=_*.",
        "0123456789",
        " \t\n\r\x1c\x85\xa0's",
        "éñßü漢字😀",
    )
    texts = [
        *(None, "", " ", "same", "same", "It's   they'LL\n\n  go "),
        "a<|endoftext|> <|endoftext|><|end",
        *(
            "".join(rng.choices(alphabet, k=rng.randint(1, 300)))
            for alphabet in alphabets * 60
        ),
        *(char * size for char in "a0=. \né" for size in (2, 3, 5, 31, 64, 65, 1000)),
        "".join(rng.choices("abcdefgh", k=100_000)),
        library.decode(rng.choices(range(50_000), k=30_000)).replace(" ", ""),
        "".join(f"{char}'s" for char in code_points[::7]),
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(2)
    encoded_df = docs_df.select("doc_id", codec.encode("text").alias("ids"))
    for doc_id, ids, decoded in encoded_df.select("*", codec.decode("ids")).collect():
        assert decoded == (texts[doc_id] or "")
        assert ids == library.encode(decoded, add_special_tokens=False).ids


def test_decode_matches_reference_for_invalid_utf8_and_unknown_ids(
    spark, codec, library
):
    rng = random.Random(6)
    id_sequences = [rng.choices(range(300), k=20) for _ in range(50)] + [
        [],
        [50256, 99_999, 64],
    ]
    rows = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    rows += [(None, ""), ([None, -1, 64], "a")]
    ids_df = spark.createDataFrame(rows, "ids array<bigint>, expected string").coalesce(
        1
    )
    assert ids_df.where(codec.decode("ids") == F.col("expected")).count() == len(rows)


def test_empty_input_returns_no_tokens(spark, codec):
    assert (
        spark.createDataFrame([], DOCS_SCHEMA).select(codec.encode("text")).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, "word_bpe_49k.json")


def test_query_digests_match_reference_tokenizer(spark, data_dir, library):
    expected = []
    for doc in queries.read_corpus_table(spark, data_dir, "documents").collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(data)
            for data in (struct.pack(f"<{len(ids)}I", *ids), decoded)
        )
        expected.append(
            (doc.doc_id, len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, data_dir)) == sorted(
        expected
    )
