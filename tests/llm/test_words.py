"""Tests for word tokenization and hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seismolake.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm.corpus import ngrams, tokenize

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé \n\x00\xa0-😀", max_size=60), min_size=1, max_size=5
)


@given(TEXTS_STRATEGY, st.integers(1, 6))
@settings(deadline=None, database=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    for alphabet, pattern in (
        (NON_SPACE, r"[^ \t-\r]+"),
        (ALPHANUMERIC, r"[^\0-/:-`{-\x7f]+"),
    ):
        tokenized_texts = [tokenize(text, pattern) for text in texts]
        expected = [
            ngrams(words, min(width, len(words))) if words else []
            for words in tokenized_texts
        ]
        offsets, hashes = Words(pa.array(texts, pa.string()), alphabet).shingles(width)
        assert list(offsets[1:] - offsets[:-1]) == list(map(len, expected))
        shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
        assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * pos + "b" + "a" * (size - pos)
        for size in range(40)
        for pos in range(size + 1)
    ]
    assert len(set(Words(pa.array(words), NON_SPACE).hashes())) == len(words)
