"""Encode n-grams as rows of word ids and pack sorted runs into compressed blocks, at a few bytes per n-gram.

A common word's id is an integer below :data:`RADIX`, and a rare word's id is its hash with the sign bit set. Trigrams
are stored with the middle word first, so sorting groups the trigrams that back off to the same bigrams.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from aerotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Three digits in this base fit in 63 bits. The base is odd, so multiplying a hash by it loses no bits.
RADIX = (1 << 21) - 3
SIGN_BIT = np.iinfo(np.int64).min
MIDDLE, FIRST, LAST = range(3)
BLOCK_SCHEMA = "shard long, entries long, block binary"
HEADER_FORMAT = "<qB"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)


def compute_ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return an int64 key per n-gram. Keys preserve sort order for n-grams of common words and are hashes otherwise."""
    keys = np.zeros(len(ngrams), np.int64)
    for word_ids in ngrams.T:
        keys *= RADIX
        keys += word_ids
    return keys


def context_bigrams(trigrams: np.ndarray) -> np.ndarray:
    """Return the context bigram of each trigram's last word."""
    return trigrams[:, :LAST]


def suffix_bigrams(trigrams: np.ndarray) -> np.ndarray:
    """Return the trailing bigram of each trigram."""
    return trigrams[:, ::LAST]


def pack_block(ngrams: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize n-grams and their integer values into a compressed block. Sorted input compresses best.

    A word id is delta-encoded against the previous n-gram if all preceding columns match. Each column is split
    into byte planes to improve compression.
    """
    columns = []
    prefix_matches = np.ones(len(ngrams), bool)
    for word_ids in ngrams.T:
        deltas = np.diff(word_ids, prepend=0)
        columns.append(_to_byte_planes(np.where(prefix_matches, deltas, word_ids)))
        prefix_matches &= deltas == 0
    columns.append(_to_byte_planes(values))
    body = pa.compress(
        b"".join(planes.tobytes() for planes in columns), "zstd", asbytes=True
    )
    return (
        struct.pack(HEADER_FORMAT, len(ngrams), len(columns))
        + bytes(map(len, columns))
        + body
    )


def unpack(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a block into its n-grams and values. Word ids are int32 if the block has no rare words."""
    num_rows, num_columns = struct.unpack_from(HEADER_FORMAT, block)
    widths = block[HEADER_BYTES : HEADER_BYTES + num_columns]
    body = block[HEADER_BYTES + num_columns :]
    planes = np.frombuffer(
        pa.decompress(body, num_rows * sum(widths), "zstd", asbytes=True), np.uint8
    )
    *columns, values = np.split(
        planes.reshape(sum(widths), num_rows), np.cumsum(list(widths[:-1]))
    )
    ngrams = np.empty(
        (num_rows, num_columns - 1), np.int32 if max(widths[:-1]) < 4 else np.int64
    )
    prefix_matches = np.ones(num_rows, bool)
    for word_ids, encoded in zip(ngrams.T, map(_from_byte_planes, columns)):
        cumulative = np.cumsum(encoded)
        run_starts = np.maximum.accumulate(
            np.where(prefix_matches, 0, np.arange(num_rows))
        )
        word_ids[:] = cumulative - (cumulative - encoded)[run_starts]
        prefix_matches &= encoded == 0
    return ngrams, _from_byte_planes(values)


def partition_by_shard(
    ngrams: np.ndarray, values: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted n-grams into one :data:`BLOCK_SCHEMA` row per shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    partitions = [
        order[start:end]
        for start, end in pairwise([*find_run_starts(shards[order]), len(order)])
    ]
    return pa.record_batch(
        {
            "shard": pa.array(
                [shards[indices[0]] for indices in partitions], pa.int64()
            ),
            "entries": pa.array([len(indices) for indices in partitions], pa.int64()),
            "block": pa.array(
                [
                    pack_block(ngrams.take(indices, axis=0), values[indices])
                    for indices in partitions
                ],
                pa.binary(),
            ),
        }
    )


def sum_by_ngram(
    ngrams: np.ndarray, values: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in key order with their summed values, or their counts if ``values`` is None."""
    keys = compute_ngram_keys(ngrams)
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    sums = (
        np.diff(starts, append=len(keys))
        if values is None
        else np.add.reduceat(values[order], starts)
    )
    return ngrams.take(order[starts], axis=0), sums


def merge_blocks(
    blocks: Iterable[bytes], ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge blocks of same-length n-grams with :func:`sum_by_ngram`. Memory use is proportional to the result size."""
    parts = [(np.zeros((0, ngram_length), np.int32), np.zeros(0, np.int64))]
    pending_rows = 0
    for block in blocks:
        parts.append(unpack(block))
        pending_rows += len(parts[-1][0])
        if pending_rows > len(parts[0][0]):
            parts, pending_rows = [_merge_counts(parts)], 0
    return _merge_counts(parts) if pending_rows else parts[0]


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def look_up(
    keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: float | np.ndarray,
) -> np.ndarray:
    """Return the value for each of ``query_keys`` in a table sorted by key, or ``default`` where the key is absent."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype) + default
    indices = np.searchsorted(keys[:-1], query_keys)
    return np.where(keys[indices] == query_keys, values[indices], default)


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, values = map(np.concatenate, zip(*parts))
    parts.clear()
    return sum_by_ngram(ngrams, values)


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split integers into one row per byte position, least significant first, omitting all-zero high bytes."""
    unsigned = values.astype("<i8").view("<u8")
    width = (int(unsigned.max(initial=0)).bit_length() + 7) // 8
    return unsigned.view(np.uint8).reshape(-1, 8).T[:width].copy()


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    values = np.zeros(planes.shape[1], "<i8")
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index::8] = plane
    return values
