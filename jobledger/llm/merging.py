"""Encode pre-tokenized pieces as BPE token ids by repeatedly merging the lowest-rank adjacent pair.

Ties go to the leftmost pair, and a piece that is already in the vocabulary is encoded as one token.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from jobledger.llm.arrays import Ragged, from_strings, to_binary

# The dtype used to serialize token ids to bytes.
PACKED = np.dtype("<u4")

# Pieces of at most this many bytes are merged in one vectorized batch.
SHORT_PIECE_BYTES = 24

# The cache is reset to the vocabulary once its pieces exceed this many bytes.
CACHE_BYTES = 8 << 20

_NO_MERGE = 2**31 - 1


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the token ids of one piece. A heap of candidate merges keeps this O(n log n)."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # The token starting at i ends at ends[i]; 0 means it was merged into the previous token.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


def build_pair_ranks(ranks: dict[bytes, int]) -> pd.Series:
    """Return the merged token id of every mergeable pair, indexed by `left << 32 | right`."""
    splits = ((token[:i], token[i:]) for token in ranks for i in range(1, len(token)))
    pairs = ((a, b) for a, b in splits if a in ranks and b in ranks)
    return pd.Series(
        {ranks[a] << 32 | ranks[b]: ranks[a + b] for a, b in pairs}, dtype=np.int64
    )


class CachedMerger:
    """Applies BPE merges within one task, caching the result for each distinct piece."""

    def __init__(self, ranks: dict[bytes, int], pair_ranks: pd.Series):
        self._ranks = ranks
        self._pairs = pair_ranks.index
        self._joined = np.append(pair_ranks.to_numpy(), _NO_MERGE)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        packed = Ragged(
            np.array(list(ranks.values()), PACKED), np.arange(len(ranks) + 1)
        )
        self._vocabulary = self._cache = pa.array(list(ranks), pa.binary()), to_binary(
            packed
        )

    def packed_ids(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each piece. Pieces must be non-empty."""
        cached, ids = (
            self._cache if self._cache[0].nbytes <= CACHE_BYTES else self._vocabulary
        )
        encoded = pa.concat_arrays([cached, pieces]).dictionary_encode()
        uncached = encoded.dictionary[len(cached) :]
        is_long = from_strings(uncached).sizes() > SHORT_PIECE_BYTES
        short_ids = to_binary(self._merge_all(from_strings(uncached.filter(~is_long))))
        long_ids = [
            merge_piece(piece, self._ranks)
            for piece in uncached.filter(is_long).to_pylist()
        ]
        long_ids = pa.array(
            [np.array(piece_ids, PACKED).tobytes() for piece_ids in long_ids],
            pa.binary(),
        )
        indices = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        ids = pa.concat_arrays(
            [ids, pa.concat_arrays([short_ids, long_ids]).take(indices)]
        )
        self._cache = encoded.dictionary, ids
        return ids.take(encoded.indices[len(cached) :])

    def _merge_all(self, pieces: Ragged) -> Ragged:
        """Encode a batch of pieces, merging the lowest-rank pair of every piece in each pass."""
        ids, is_last = self._byte_ids[pieces.values], np.zeros(len(pieces.values), bool)
        is_last[pieces.bounds[1:] - 1] = True
        merge_ranks, stale = np.full(len(ids), _NO_MERGE), np.flatnonzero(~is_last)
        while True:
            merge_ranks[stale] = self._joined[
                self._pairs.get_indexer(ids[stale] << 32 | ids[stale + 1])
            ]
            bounds = np.append(0, np.flatnonzero(is_last) + 1)
            best = np.minimum.reduceat(
                merge_ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            positions = best[best >> 32 != _NO_MERGE] & 0xFFFFFFFF
            if not len(positions):
                return Ragged(ids.astype(PACKED), bounds)
            ids[positions + 1] = merge_ranks[positions]
            ids, is_last, merge_ranks = (
                np.delete(values, positions) for values in (ids, is_last, merge_ranks)
            )
            positions -= np.arange(len(positions))
            stale = np.concatenate([positions - 1, positions])
            stale = stale[~is_last[stale]]
