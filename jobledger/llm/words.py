"""Vectorised tokenization of text batches, and 64-bit hashing of words and word n-grams."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from jobledger.llm.arrays import Ragged, sizes_to_offsets, from_strings, concat_ranges
from jobledger.llm.characters import NUMBER, classify_bytes

# Regex matching the same words as `tokenize_whitespace`, for use with Spark's built-in functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of 64-bit integers."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of `data`, zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each slice of the byte array `data` in 8-byte blocks."""
    blocks = _sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked = blocks[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(mix64(masked) + remaining)

    hashes = hash_blocks(starts, sizes)
    multi_block_idx = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[multi_block_idx] - 1) // 8
    slice_idx = np.repeat(multi_block_idx, extra_blocks)
    offsets = 8 * concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        slice_idx,
        hash_blocks(starts[slice_idx] + offsets, sizes[slice_idx] - offsets),
    )
    return hashes


class TokenizedTexts(NamedTuple):
    """Word byte offsets for a batch of texts. Text i has words `bounds[i]:bounds[i + 1]`."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> Ragged:
        """Return the word hashes of each text."""
        hashes = hash_slices(self.texts.values, self.starts, self.ends - self.starts)
        return Ragged(hashes, self.bounds)

    def hashes_with_stems(self, stem_bytes: Sequence[int]) -> Ragged:
        """Return each word's hash, followed by a prefix hash for each length in `stem_bytes`.

        Prefixes can be at most seven bytes. A word shorter than the prefix uses its own hash.
        """
        word_hashes = self.hashes().values
        sizes = self.ends - self.starts
        prefixes = _sliding_uint64(self.texts.values)[self.starts]
        stems = [
            np.where(
                sizes >= size,
                mix64(prefixes & _LOW_BYTE_MASKS[size] | size << 56),
                word_hashes,
            )
            for size in stem_bytes
        ]
        return Ragged(
            np.column_stack([word_hashes, *stems]).reshape(-1),
            self.bounds * (len(stems) + 1),
        )


def _words_from_mask(texts: Ragged, is_word_byte: np.ndarray) -> TokenizedTexts:
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return TokenizedTexts(texts, starts, ends, np.searchsorted(starts, texts.bounds))


def tokenize_whitespace(column: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalising the words."""
    texts = from_strings(column)
    data = texts.values
    return _words_from_mask(texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def tokenize_alphanumeric(column: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of Unicode letters and digits. Requires valid UTF-8."""
    texts = from_strings(pc.utf8_lower(column))
    return _words_from_mask(texts, classify_bytes(texts.values) <= NUMBER)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the `width` words at each of `starts`. Different seeds give independent hashes."""
    if not len(starts):
        return np.empty(0, np.int64)
    multipliers = mix64(np.arange(width) + (seed << 32)) | 1
    return mix64(sliding_window_view(hashes, width)[starts] @ multipliers)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash every shingle of `width` words. A shorter, non-empty text yields a single shingle."""
    word_counts = words.sizes()
    starts = sizes_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1], np.int64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.values
    n_shingles = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return Ragged(
        hash_windows(padded, concat_ranges(starts[:-1], n_shingles), width),
        sizes_to_offsets(n_shingles),
    )
