"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone yields the same two tokens. The encoder therefore takes
the longest token at each position, found by Aho-Corasick, and falls back to shorter ones when a
pair is incompatible. It backtracks from each position at most once, so it runs in linear time.
"""

import json
import os
import unicodedata
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from seismolake.llm.batches import (
    to_list_array,
    counts_to_offsets,
    apply_arrow_udf,
    concat_ranges,
)

# Byte-level pre-tokenization splits text into pieces. Merges never cross a piece boundary.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
_MAX_CACHE_SIZE = 500_000
_MAX_CACHED_PIECE_LENGTH = 64
_NO_TOKEN = -1


class BytePairCodec:
    """Encode and decode columns using a byte-level BPE file from the ``tokenizers`` library.

    ``file_name`` is looked up in ``folder``, which defaults to ``$TOKENIZER_DIR``. Only the driver
    reads the file; its lookup tables, bounded by the vocabulary size, are broadcast to executors.
    """

    def __init__(self, spark: SparkSession, file_name: str, folder: str | None = None):
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)
        with open(path, encoding="utf-8") as file:
            self._tables = spark.sparkContext.broadcast(_read_tables(json.load(file)))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, recognizing special tokens; empty for null input."""
        return apply_arrow_udf(partial(_encode, self._tables), "array<int>", text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        return apply_arrow_udf(partial(_decode, self._tables), "string", token_ids)


def _read_tables(config: dict) -> dict:
    """Build the token tables, ordered by rank (bytes, then merges), and the offset table, by id."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    _validate_byte_level_bpe(config)
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, 0x100)
    )
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    tokens = [*map(chr, byte_decoder), *map("".join, merges)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    merge_pairs = [(ranks[left], ranks[right]) for left, right in merges]
    if len(ranks) < len(tokens) or any(
        max(pair) >= rank for rank, pair in enumerate(merge_pairs, 256)
    ):
        raise ValueError("Every merge must make a new token out of earlier ones")
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    bytes_by_id = {
        i: token.translate(byte_decoder).encode("latin-1")
        for token, i in model["vocab"].items()
    }
    bytes_by_id |= {i: content.encode() for content, i in special_tokens.items()}
    token_bytes = [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)]
    return {
        "tokens": [token.translate(byte_decoder) for token in tokens],
        "halves": merge_pairs,
        "ids": [model["vocab"][token] for token in tokens],
        "special": special_tokens,
        "too_new": _get_unsupported_characters(),
        "bytes": np.frombuffer(b"".join(token_bytes), np.uint8),
        "offsets": counts_to_offsets(list(map(len, token_bytes))),
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _get_unsupported_characters() -> str:
    """Return letters and digits from Unicode versions newer than ``tokenizers`` supports."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumerics = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    unassigned = (char for char in alphanumerics if unicodedata.category(char) == "Cn")
    return "".join(char for char in unassigned if len(pre_tokenize(f"!{char}")) == 1)


class _Encoder(dict):
    """Map text pieces to their token ids as little-endian bytes, caching recent pieces."""

    def __init__(self, tables: dict):
        tokens = tables["tokens"]
        self.matcher = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self.matcher.add_word(token, (len(token) - 1, rank))
        self.matcher.make_automaton()
        self.lengths = list(map(len, tokens))
        self.shorter = [
            (self._longest(token[:-1]) or [_NO_TOKEN])[0] for token in tokens
        ]
        self.halves = [None] * 256 + tables["halves"]
        self.merges = {pair: rank for rank, pair in enumerate(tables["halves"], 256)}
        self.ids = [i.to_bytes(4, "little") for i in tables["ids"]]
        self.special = {
            text: i.to_bytes(4, "little") for text, i in tables["special"].items()
        }
        special_patterns = sorted(
            map(regex.escape, self.special), key=len, reverse=True
        )
        self.around_special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self.usual_pieces = regex.compile(
            _PRETOKENIZE_PATTERN.format(letter=r"\p{L}", digit=r"\p{N}")
        )
        self.too_new = rf"[{tables['too_new']}\x00]"
        supported = {
            category: rf"[\p{{{category}}}--{self.too_new}]" for category in "LN"
        }
        self.careful_pieces = regex.compile(
            _PRETOKENIZE_PATTERN.format(letter=supported["L"], digit=supported["N"]),
            regex.VERSION1,
        )

    def encode(self, text: str, has_unsupported_chars: bool) -> bytes:
        pattern = self.careful_pieces if has_unsupported_chars else self.usual_pieces
        return b"".join(
            self.special.get(part)
            or b"".join(map(self.__getitem__, pattern.findall(part)))
            for part in self.around_special.split(text)
        )

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(
            [self.ids[rank] for rank in self._search(piece.encode().decode("latin-1"))]
        )
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHE_SIZE:
                self.clear()
            self[piece] = ids
        return ids

    def _longest(self, piece: str) -> list[int]:
        """Return the rank of the longest token starting at each byte offset."""
        longest = [_NO_TOKEN] * len(piece)
        for end_index, (offset, rank) in self.matcher.iter(piece):
            longest[end_index - offset] = rank
        return longest

    def _search(self, piece: str) -> list[int]:
        longest = self._longest(piece)
        lengths = self.lengths
        next_prefix = self.shorter
        tokens = []
        dead_ends = set()
        position = 0
        token = longest[0]
        while True:
            stop = position + lengths[token]
            if stop not in dead_ends and (
                not tokens or self._compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if stop == len(piece):
                    return tokens
                position, token = stop, longest[stop]
            elif next_prefix[token] != _NO_TOKEN:
                token = next_prefix[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]

    def _compatible(self, left: int, right: int) -> bool:
        """Check whether two tokens can be adjacent in a BPE encoding.

        Undo the merges at their boundary, latest first, and verify that no merge across the
        boundary would have taken priority.
        """
        merges, merge_pairs = self.merges, self.halves
        rank_limit = len(merge_pairs)
        while merges.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = merge_pairs[right][0]
        return False


def _encode(broadcast: Broadcast, texts: pa.Array) -> pa.Array:
    # Cache the encoder in the broadcast value, which each worker reuses across tasks.
    tables = broadcast.value
    if "encoder" not in tables:
        tables["encoder"] = _Encoder(tables)
    encoder = tables["encoder"]
    texts = texts.fill_null("")
    has_unsupported_chars = pc.match_substring_regex(texts, encoder.too_new)
    encoded = list(
        map(encoder.encode, texts.to_pylist(), has_unsupported_chars.to_pylist())
    )
    return to_list_array(
        counts_to_offsets(list(map(len, encoded))) // 4,
        np.frombuffer(b"".join(encoded), "<i4"),
    )


def _decode(broadcast: Broadcast, token_ids: pa.Array) -> pa.Array:
    token_bytes = broadcast.value["bytes"]
    offsets = broadcast.value["offsets"]
    empty_token_id = len(offsets) - 2
    ids = token_ids.flatten().fill_null(empty_token_id).to_numpy()
    ids = np.where((ids < 0) | (ids > empty_token_id), empty_token_id, ids)
    lengths = np.diff(offsets)[ids]
    data = token_bytes[concat_ranges(offsets[ids], lengths)].tobytes()
    row_offsets = counts_to_offsets(lengths)[
        counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    ]
    spans = zip(row_offsets[:-1].tolist(), row_offsets[1:].tolist())
    return pa.array(
        [data[start:stop].decode(errors="replace") for start, stop in spans], "string"
    )
