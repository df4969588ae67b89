"""Tokenize batches of text into 64-bit word and shingle hashes directly on Arrow buffers, avoiding Python strings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 1 << 19
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class RaggedArray(NamedTuple):
    """Variable-length segments, one per text. Segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def run(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def each(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def to_arrow(self) -> pa.ListArray:
        signed = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(signed)
        )


class WordSpans(NamedTuple):
    """Byte offsets and lengths of the words in ``data``, grouped by text via ``bounds`` as in :class:`RaggedArray`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> RaggedArray:
        """Hash each word, or only its first ``prefix_bytes`` bytes. Words are read in 8-byte chunks."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = (
            uint64_view[self.starts[word_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_word_idx] += segment_sums(
            RaggedArray(
                mix64(tail_chunks + offset.astype(np.uint64) * GOLDEN_GAMMA),
                bounds_from_sizes(tail_counts),
            )
        )
        return RaggedArray(mix64(hashes), self.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def bounds_from_sizes(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = bounds_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(segments: RaggedArray) -> np.ndarray:
    """Sum each segment of unsigned integers, modulo 2**64."""
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(segments.values)])[
            segments.bounds
        ]
    )


def ragged_from_arrow(lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert an Arrow column of numeric lists. Null lists become empty segments and null elements are dropped."""
    values = pc.list_flatten(lists)
    bounds = bounds_from_sizes(pc.list_value_length(lists).fill_null(0).to_numpy())
    if values.null_count:
        values, bounds = (
            values.drop_null(),
            bounds_from_sizes(values.is_valid().to_numpy(zero_copy_only=False))[bounds],
        )
    return RaggedArray(values.to_numpy(), bounds)


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices whose ``sizes`` sum to about ``target_size``, to bound working memory."""
    slice_starts = np.flatnonzero(
        np.diff(bounds_from_sizes(sizes + 1)[:-1] // target_size, prepend=-1)
    )
    for start, end in pairwise([*slice_starts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` bytes of ``text`` each."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), target_bytes
        )


def texts_to_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each text. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace without normalizing them."""
    data, bounds = texts_to_bytes(texts)
    return _word_spans_from_mask(
        data, bounds, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def tokenize_normalized(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them on whitespace and punctuation."""
    data, bounds = texts_to_bytes(pc.utf8_lower(texts))
    word_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    symbol_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero((data | 1) == 0xE3)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    word_mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return _word_spans_from_mask(data, bounds, word_mask)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of ``width`` consecutive words, in order. Shorter texts yield one shingle, empty texts none."""
    sizes = words.sizes()
    shingle_counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    starts = bounds_from_sizes(sizes + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = words.values
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[offset : offset + len(window_hashes)]
    return RaggedArray(
        mix64(window_hashes[concat_ranges(starts[:-1], shingle_counts)]),
        bounds_from_sizes(shingle_counts),
    )


def distinct(segments: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values within each segment."""
    sorted_segments = RaggedArray(segments.values.copy(), segments.bounds)
    for segment in sorted_segments.each():
        segment.sort()
    is_first = np.ones(len(segments.values) + 1, bool)
    is_first[1:-1] = sorted_segments.values[1:] != sorted_segments.values[:-1]
    is_first[segments.bounds] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        sorted_segments.values[unique_idx], np.searchsorted(unique_idx, segments.bounds)
    )


def permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd 32-bit multipliers, each a pseudorandom permutation of well-mixed 32-bit hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    ) | np.uint32(1)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def _word_spans_from_mask(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(word_mask & ~continues_word[1:])
    return WordSpans(
        data, starts, inclusive_ends - starts + 1, np.searchsorted(starts, bounds)
    )
