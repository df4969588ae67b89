"""SentencePiece encoding and decoding for BPE models, producing the same ids as the original library.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that running
BPE on the pair's characters reproduces the pair (van Antwerpen and Neubeck, 2024). A text can therefore be encoded
from left to right: take the longest piece compatible with the previous one, and backtrack when there is none.
"""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from aerotally.llm.corpus import map_text_batches, text_or_empty
from aerotally.llm.words import (
    SLICE_BYTES,
    RaggedArray,
    WordSpans,
    ragged_from_arrow,
    split_batch,
    texts_to_bytes,
    split_text_batches,
)
from aerotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers and enum values of the SentencePiece model file.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, DUMMY_PREFIX, TRIM_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2

# Per-worker cache limits: pair compatibility results, and text segments with their ids.
REMEMBERED_PAIRS = 1 << 18
REMEMBERED_BYTES = 20 << 20


@dataclass(frozen=True)
class SentencePieceModel:
    """The surface bytes, score and type of each piece, indexed by token id."""

    surfaces: tuple[bytes, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_space: bool

    @classmethod
    def load(cls, path: str | Path | None = None) -> SentencePieceModel:
        """Load a model file, by default the one in ``$TOKENIZER_DIR``.

        Raises ``ValueError`` unless it is a BPE model with byte fallback and no text normalization.
        """
        fields = list(
            _parse_protobuf_fields(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
                ).read_bytes()
            )
        )
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        kinds = tuple(piece.get(PIECE_KIND, NORMAL) for piece in pieces)
        is_supported_bpe = (
            trainer.get(MODEL_TYPE) == BPE
            and trainer.get(BYTE_FALLBACK)
            and not trainer.get(SPACE_AS_SUFFIX)
        )
        preserves_spaces = not normalizer.get(TRIM_SPACES, 1) and normalizer.get(
            ESCAPE_SPACES, 1
        )
        normalizes_text = normalizer.get(CHARACTER_MAP) or not preserves_spaces
        if (
            not is_supported_bpe
            or normalizes_text
            or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}
        ):
            raise ValueError(
                "The model must be BPE with byte fallback, without normalization or user-defined pieces"
            )

        def get_surface(text: bytes, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(text[1:-1], 16)])
            if kind == UNKNOWN:
                return trainer.get(
                    UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
                )
            return text.replace(SPACE_MARK.encode(), b" ") if kind == NORMAL else b""

        surfaces = tuple(
            get_surface(piece[PIECE_TEXT], kind) for piece, kind in zip(pieces, kinds)
        )
        scores = tuple(
            struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0] for piece in pieces
        )
        return cls(surfaces, scores, kinds, bool(normalizer.get(DUMMY_PREFIX, 1)))


class SegmentCache:
    """Cache of packed ids by text segment. Uses flat arrays, as Python objects would need several times the memory."""

    def __init__(self) -> None:
        self.stretches = self.ids = pa.array([b""])
        self.hashes = np.zeros(1, np.uint64)
        self.rows = np.zeros(1, np.int32)

    def look_up(self, segments: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
        """Return the packed ids of distinct segments, encoding cache misses. When full, evict the newest half."""
        data, offsets = texts_to_bytes(segments)
        hashes = (
            WordSpans(data, offsets[:-1], np.diff(offsets), offsets).hashes().values
        )
        rows = self.rows[np.searchsorted(self.hashes[:-1], hashes)]
        misses = np.flatnonzero(pc.not_equal(self.stretches.take(rows), segments))
        misses = misses[np.argsort(hashes[misses])]
        rows[misses], new_segments = len(self.ids) + np.arange(
            len(misses)
        ), segments.take(misses)
        insert_at = np.searchsorted(self.hashes, hashes[misses])
        self.hashes, self.rows = np.insert(
            self.hashes, insert_at, hashes[misses]
        ), np.insert(self.rows, insert_at, rows[misses])
        self.stretches = pa.concat_arrays([self.stretches, new_segments])
        self.ids = pa.concat_arrays(
            [self.ids, pa.array(map(encode, new_segments.to_pylist()), pa.binary())]
        )
        packed_ids = self.ids.take(rows)
        while (
            len(self.ids) > 1
            and self.stretches.nbytes + self.ids.nbytes > REMEMBERED_BYTES
        ):
            half = len(self.ids) // 2
            self.hashes, self.rows = (
                self.hashes[self.rows < half],
                self.rows[self.rows < half],
            )
            self.stretches, self.ids = self.stretches[:half], self.ids[:half]
        return packed_ids


class Encoder:
    def __init__(self, model: SentencePieceModel):
        vocab = list(enumerate(zip(model.surfaces, model.kinds)))
        self.adds_space = model.adds_space
        self.ids = {
            surface.decode(): token_id
            for token_id, (surface, kind) in vocab
            if kind == NORMAL
        }
        self.byte_ids = {
            surface[0]: token_id for token_id, (surface, kind) in vocab if kind == BYTE
        }
        self.scores = {
            piece: model.scores[token_id] for piece, token_id in self.ids.items()
        }
        self.shorter = {
            piece: self._longest_prefix(piece[:-1])
            for piece in self.ids
            if len(piece) > 1
        }
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Text can be split between two bytes that are never adjacent in a piece, since no merge spans them.
        # Never split before a UTF-8 continuation byte (0x80 to 0xBF).
        self.is_seam = np.ones((256, 256), bool)
        self.is_seam[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            self.is_seam[pair] = False
        self._verdicts: dict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_judged = 0
        self._cache = SegmentCache()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids, splitting at every safe boundary and encoding each distinct segment once."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = texts_to_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_seam.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids, id_offsets = texts_to_bytes(
            self._cache.look_up(segments.dictionary, self._packed_ids).take(
                segments.indices
            )
        )
        return RaggedArray(
            ids.view("<i4"), id_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        )

    def split(self, text: str) -> list[str]:
        """Split a text into pieces. An out-of-vocabulary character becomes its own piece.

        Only one sequence of compatible pieces can reach a given position, so a position that has failed once is
        marked in a bitfield and never retried. This keeps the search linear.
        """
        longest_match = list(text)
        for last_index, piece in self.automaton.iter(text):
            longest_match[last_index + 1 - len(piece)] = piece
        longest_match.append("")
        failed = bytearray(len(text) // 8 + 1)
        is_compatible = self._compatible
        next_prefix = self.shorter
        pieces, pos, piece = [""], 0, longest_match[0]
        while piece:
            end = pos + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                pos, piece = end, longest_match[end]
                continue
            while piece not in next_prefix:
                failed[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
            piece = next_prefix[piece]
        return pieces[1:]

    def _compatible(self, left: str, right: str) -> bool:
        is_compatible = self._verdicts[left].get(right)
        if is_compatible is None:
            self._pairs_judged += 1
            if self._pairs_judged % REMEMBERED_PAIRS == 0:
                self._verdicts.clear()
            is_compatible = self._verdicts[left][right] = self._merges_into(left, right)
        return is_compatible

    def _longest_prefix(self, text: str) -> str:
        return (
            text
            if len(text) == 1 or text in self.ids
            else self._longest_prefix(text[:-1])
        )

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether BPE (highest score first, leftmost on ties) reproduces the pair from its characters."""
        symbols = list(left + right)
        get_score = self.scores.get
        no_merge = -np.inf
        merge_scores = [
            get_score(first + second, no_merge) for first, second in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            pos = merge_scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del merge_scores[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(merge_scores))):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], no_merge)
        return symbols == ([left, right] if left else [right])

    def _packed_ids(self, segment: bytes) -> bytes:
        ids = []
        for piece in self.split(segment.decode()):
            ids += (
                [self.ids[piece]]
                if piece in self.ids
                else [self.byte_ids[byte] for byte in piece.encode()]
            )
        return struct.pack(f"<{len(ids)}i", *ids)


class Decoder:
    def __init__(self, model: SentencePieceModel):
        self.kinds = np.array(model.kinds, np.uint8)
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if kind == NORMAL and model.adds_space
                else surface
            )
            for surface, kind in zip(model.surfaces, model.kinds)
        ]
        # The second half of the table holds each piece's form at the start of a text, without the dummy prefix.
        self.surfaces = pa.array(
            [*model.surfaces, *initial_surfaces], pa.large_binary()
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode token ids to texts. Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD."""
        if ((ids.values < 0) | (ids.values >= len(self.kinds))).any():
            raise ValueError("An id lies outside the model's vocabulary")
        kinds = self.kinds.take(ids.values)
        surface_indices = ids.values.copy()
        non_control_positions = np.append(np.flatnonzero(kinds != CONTROL), len(kinds))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, ids.bounds[:-1])
        ]
        surface_indices[first_positions[first_positions < ids.bounds[1:]]] += len(
            self.kinds
        )
        data, offsets = texts_to_bytes(self.surfaces.take(surface_indices))
        raw, texts = data.tobytes(), []
        for start, end in pairwise(ids.bounds.tolist()):
            boundaries = [
                start,
                *(np.flatnonzero(kinds[start:end] == CONTROL) + start),
                end,
            ]
            texts.append(
                "".join(
                    _decode_utf8_lossy(raw[left:right])
                    for left, right in pairwise(offsets[boundaries])
                )
            )
        return pa.array(texts, pa.string())


def encode_documents(
    docs: DataFrame, model: SentencePieceModel, decode: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without BOS and EOS ids.

    With ``decode``, the same pass adds the decoded ``text``. Null and empty texts produce no ids.
    Rows are encoded independently regardless of ``doc_id``, and other columns are ignored.
    """
    # A broadcast value lives as long as its Python worker, so an encoder stored in one stays warm between tasks.
    worker_cache = docs.sparkSession.sparkContext.broadcast([])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not worker_cache.value:
            worker_cache.value.extend([Encoder(model), Decoder(model)])
        encoder, decoder = worker_cache.value
        for batch in split_text_batches(batches):
            ids = encoder.encode(batch["text"])
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_arrow()}
            )
            yield (
                encoded.append_column("text", decoder.decode(ids))
                if decode
                else encoded
            )

    schema = "doc_id long, ids array<int>" + (", text string" if decode else "")
    return map_text_batches(
        docs.select(col("doc_id").cast("long"), text_or_empty()), encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``.

    A null array is treated as empty and null ids are skipped. An out-of-vocabulary id fails the job.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for input_batch in batches:
            for batch in split_batch(
                input_batch,
                pc.list_value_length(input_batch["ids"]).to_numpy(),
                SLICE_BYTES,
            ):
                yield batch.append_column(
                    "text", decoder.decode(ragged_from_arrow(batch["ids"]))
                )

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return ids_df.mapInArrow(decode_batches, "doc_id long, ids array<int>, text string")


def _decode_utf8_lossy(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
        )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message: varints as ints, all other values as bytes."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
