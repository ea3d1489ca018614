"""Tokenize batches of texts into words and shingles, as NumPy arrays of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import xxhash

from seismolake.llm.batches import counts_to_offsets, concat_ranges

_SPACE = ord(" ")
# The constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to a space."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Translation tables that split on ASCII whitespace or on any non-alphanumeric ASCII character.
NON_SPACE = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a permutation of 32-bit hashes."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` values by recursively combining the hashes of its halves."""
    if width == 1:
        return hashes
    shift = width // 2
    half_hashes = hash_ngrams(hashes, width - shift)
    combined = (
        half_hashes[:-shift] * _MIX_MULTIPLIERS[0]
        + half_hashes[shift:] * _MIX_MULTIPLIERS[1]
    )
    return combined ^ (combined >> 29)


class Words:
    """A batch of tokenized texts in one contiguous buffer. Null texts have no words.

    Text i has the words ``offsets[i]:offsets[i + 1]``. Word j is ``data[starts[j]:stops[j]]``, and
    text i begins at byte ``text_starts[i]`` of ``data``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.data = b" ".join([b"", *self.texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.stops = boundaries[1::2]
        self.text_starts = 1 + counts_to_offsets([len(text) + 1 for text in self.texts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def _eight_bytes(self, byte_offsets: np.ndarray) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            byte_offsets
        ]

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most 8) of each word, packed into an integer."""
        masks = _LOW_BYTE_MASKS[np.minimum(self.stops - self.starts, n_bytes)]
        return self._eight_bytes(self.starts) & masks

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.stops - self.starts
        hashes = mix64(self.prefixes(8) + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = mix64(
            hashes[over_8_bytes] ^ self._eight_bytes(self.stops[over_8_bytes] - 8)
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        hashes[over_16_bytes] = list(
            map(xxhash.xxh3_64_intdigest, self.cut(over_16_bytes, over_16_bytes + 1))
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and shingle hashes.

        A non-empty text with fewer than ``width`` words yields a single shingle.
        """
        hashes = self.hashes()
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        offsets = counts_to_offsets(counts)
        padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
        shingles = hash_ngrams(padded, width)[concat_ranges(self.offsets[:-1], counts)]
        for text_index in np.flatnonzero((self.counts > 0) & (self.counts < width)):
            word_hashes = hashes[
                self.offsets[text_index] : self.offsets[text_index + 1]
            ]
            shingles[offsets[text_index]] = hash_ngrams(word_hashes, len(word_hashes))[
                0
            ]
        return offsets, shingles

    def cut(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> list[bytes]:
        """Return the translated bytes for each half-open range of word indices."""
        spans = zip(
            self.starts[start_indices].tolist(), self.stops[stop_indices - 1].tolist()
        )
        return [self.data[start:stop] for start, stop in spans]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1
