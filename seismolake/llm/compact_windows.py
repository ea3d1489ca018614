"""Compute MinHash signatures for all subsequences of a text using compact windows.

In the Cartesian tree of a text's token hashes, a node's pivot is the token with the minimum hash in
its range. Every subsequence within that range that contains the pivot has the same MinHash, so one
compact window represents them all. A text of n tokens has about 2n / t nodes of width at least t
(Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023).
"""

import numpy as np

from seismolake.llm.words import mix64

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 2**32))


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, pivot and exclusive end of nodes at least ``width`` wide, in text order.

    ``hashes`` are 32-bit token hashes and ``offsets`` are the text boundaries. All trees are built
    together, level by level. Ties are broken by hashed position, which keeps the tree shallow for
    repetitive text.
    """
    positions = np.arange(len(hashes) + 1, dtype=np.uint32)
    sort_keys = (
        np.append(hashes, np.uint32(0)).astype(np.uint64) << 32
        | positions * _HASH_MULTIPLIER
    )
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.empty((0, 3), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_keys = np.minimum.reduceat(sort_keys[: spans[-1, 1] + 1], spans.ravel())[
            ::2
        ]
        pivots = (min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(
            np.int64
        )
        levels.append(np.column_stack([spans[:, 0], pivots, spans[:, 1]]))
        spans = np.column_stack([spans[:, 0], pivots, pivots + 1, spans[:, 1]]).reshape(
            -1, 2
        )
    nodes = np.concatenate(levels)
    return tuple(nodes[np.argsort(nodes[:, 1])].T)


def signature_intervals(
    tokens: np.ndarray, offsets: np.ndarray, width: int, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first start, last start and key of each run of subsequences sharing a signature.

    For each hash function, the compact windows partition the start positions of ``width``-token
    subsequences into intervals. Intersecting the intervals across all ``multipliers`` yields the
    intervals over which the full MinHash signature is constant.
    """
    intervals_by_hash = []
    for multiplier in multipliers:
        hashes = tokens.astype(np.uint32) * multiplier
        lefts, pivots, rights = compact_windows(hashes, offsets, width)
        start_bounds = (
            np.maximum(lefts, pivots - width + 1),
            np.minimum(pivots, rights - width),
        )
        intervals_by_hash.append((*start_bounds, tokens[pivots]))
    first_starts = np.sort(
        np.concatenate([intervals[0] for intervals in intervals_by_hash]), kind="stable"
    )
    first_starts = first_starts[np.diff(first_starts, prepend=-1) > 0]
    last_starts = np.full(len(first_starts), len(tokens))
    keys = np.zeros(len(first_starts), np.uint64)
    for hash_first_starts, hash_last_starts, pivot_tokens in intervals_by_hash:
        interval_indices = np.searchsorted(hash_first_starts, first_starts, "right") - 1
        last_starts = np.minimum(last_starts, hash_last_starts[interval_indices])
        keys = mix64(keys + pivot_tokens[interval_indices])
    return first_starts, last_starts, keys
