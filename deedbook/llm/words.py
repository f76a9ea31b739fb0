"""Split text into words on ASCII whitespace and hash sliding windows of words (n-grams)."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from deedbook.llm.batches import sizes_to_offsets, concat_ranges, utf8_bytes

WORD = r"[^\x20\x09-\x0D]+"

# Words up to this length use vectorized hashing, with one seed per lane and length.
_SHORT_WORD_BYTES = 32
_SEEDS = np.random.PCG64(1).random_raw((2, _SHORT_WORD_BYTES + 1))
# Hashes per block, sized to fit in the CPU cache.
_STRIP = 1 << 14


def split_words(text: Column | str) -> Column:
    """Split a text column into an array of words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts. ``edges`` holds alternating start and end byte offsets."""

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts using the same rules as :func:`split_words`."""
        # Padding separates the texts and makes 8-byte reads safe from any position in a word.
        padded = pc.binary_join_element_wise(
            texts.fill_null("").cast(pa.string()), "", " " * 8
        )
        data, bounds = utf8_bytes(padded)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(data, edges, np.searchsorted(edges, bounds) // 2)

    def window_counts(self, width: int, whole_if_short: bool = False) -> np.ndarray:
        """Count the windows in each text.

        With ``whole_if_short``, a text with 1 to ``width - 1`` words counts as one window.
        """
        sizes = np.diff(self.offsets)
        return np.maximum(sizes - width + 1, whole_if_short & (sizes > 0))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of the first word of every full window."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def window_hashes(
        self, width: int, whole_if_short: bool = False, lane: int = 0
    ) -> np.ndarray:
        """Compute a deterministic 64-bit hash per window. Lanes 0 and 1 are independent hashes."""
        hashes = np.empty(self.offsets[-1], np.uint64)
        for offset in range(0, len(hashes), _STRIP):
            edges = self.edges[2 * offset : 2 * (offset + _STRIP)]
            hashes[offset : offset + _STRIP] = self._hashes(
                edges[::2], edges[1::2], lane
            )
        hashes, starts = self._laid_out(hashes, width, whole_if_short)
        for offset in range(0, len(hashes), _STRIP):
            combined = _rolling_reduce(
                hashes[offset : offset + _STRIP + width - 1], width, _combine_hashes
            )
            hashes[offset : offset + len(combined)] = combined
        return hashes[starts]

    def window_codes(self, width: int, whole_if_short: bool = False) -> np.ndarray:
        """Dictionary-encode the windows, so that only identical word sequences share a code."""
        buffers = [
            None,
            *map(pa.py_buffer, (np.append(self.edges, len(self.data)), self.data)),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        dict_encoded = words_and_gaps.take(
            np.arange(0, len(self.edges), 2)
        ).dictionary_encode()
        codes, starts = self._laid_out(
            dict_encoded.indices.to_numpy() + 1, width, whole_if_short
        )
        return _rolling_reduce(codes, width, _dictionary_encode_pairs)[starts]

    def _laid_out(
        self, values: np.ndarray, width: int, whole_if_short: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-word values with short windows zero-padded, and the window offsets."""
        sizes = np.diff(self.offsets)
        counts = self.window_counts(width, whole_if_short)
        pad_sizes = np.maximum(width - sizes, 0) * counts
        padded = np.insert(values, np.repeat(self.offsets[1:], pad_sizes), 0)
        return padded, concat_ranges(sizes_to_offsets(sizes + pad_sizes)[:-1], counts)

    def _hashes(self, starts: np.ndarray, ends: np.ndarray, lane: int) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = ends - starts
        hashes = _SEEDS[lane].take(sizes, mode="clip")
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            excess_bits = 8 * np.maximum(offset + 8 - sizes[pending], 0).view(np.uint64)
            hashes[pending] = _combine_hashes(
                hashes[pending], uint64_view[starts[pending] + offset] << excess_bits
            )
            pending = np.flatnonzero(sizes > offset + 8)
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[starts[word] : ends[word]], lane
            )
        return hashes


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    # The multipliers come from the SplitMix64 generator.
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed += second
    mixed ^= mixed >> 32
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 29
    return mixed


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
