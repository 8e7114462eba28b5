"""Batch encoding and decoding with a SentencePiece model file. Only normalization is delegated to the library."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tagloom.llm.batches import (
    to_binary_column,
    to_byte_rows,
    chunk_bounds,
    iter_values,
)
from tagloom.llm.piece_lattice import (
    LATTICE_CHARS,
    MergeSteps,
    PieceLattice,
    TextChunk,
    UnigramSteps,
)
from tagloom.llm.word_cache import WordCache
from tagloom.models.ragged import Ragged
from tagloom.runtime import TooLargeError

MAX_MODEL_BYTES = 32 << 20

# Protobuf field numbers and enum values used in the model file.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _DUMMY_PREFIX, _TRIMS_SPACES, _ESCAPES_SPACES = 3, 3, 3, 4, 5
_NORMAL, _UNKNOWN, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 4, 5, 6
_STEPS_OF_MODEL_TYPE = {1: UnigramSteps, 2: MergeSteps}

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_PRIVATE_USE = range(0xF0000, 0x10FFFE)
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs from a protobuf message, to read settings the library does not expose."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field, message[offset : (offset := offset + size)]


class _Placeholders:
    """Map each user-defined piece to a single placeholder character so the lattice cannot split or extend it.

    Placeholders are characters that appear in no piece. If the input already contains one, it is replaced with the
    placeholders for its bytes, or with another unknown character when the model has no byte fallback.
    """

    def __init__(
        self,
        user_ids: Mapping[str, int],
        byte_ids: Mapping[int, int],
        normal_pieces: Iterable[str],
    ):
        used_chars = set().union(*normal_pieces, *user_ids)
        unused_chars = (
            char for char in map(chr, _PRIVATE_USE) if char not in used_chars
        )
        id_to_char = dict(zip([*user_ids.values(), *byte_ids.values()], unused_chars))
        unk_char = next(unused_chars)
        self.ids = {char: piece_id for piece_id, char in id_to_char.items()}
        self._replacements = {
            piece.encode(): id_to_char[piece_id].encode()
            for piece, piece_id in user_ids.items()
        }
        for literal in map(str.encode, self.ids):
            escaped = (
                "".join(id_to_char[byte_ids[byte]] for byte in literal)
                if byte_ids
                else unk_char
            )
            self._replacements[literal] = escaped.encode()
        self._pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._replacements, key=len, reverse=True)))
        )

    def put_into(self, text: bytes) -> bytes:
        """Replace user-defined pieces in normalized text with placeholders, using leftmost-longest matching."""
        return self._pattern.sub(lambda match: self._replacements[match[0]], text)


class PieceModel:
    """A unigram or BPE model, with or without byte fallback. Pieces marked as unused are not supported.

    BPE IDs match the SentencePiece library exactly. Unigram paths match its score but may break ties differently.
    User-defined pieces are never split, whereas the library's unigram search only strongly prefers them.
    """

    def __init__(self, content: bytes):
        if len(content) > MAX_MODEL_BYTES:
            raise TooLargeError(f"a model file may have {MAX_MODEL_BYTES:,} bytes")
        self._content = content
        self._cache = WordCache()
        processor = SentencePieceProcessor(model_proto=content)
        fields = list(_fields(content))
        piece_types = [
            dict(_fields(piece)).get(_PIECE_TYPE, _NORMAL)
            for field, piece in fields
            if field == _PIECE
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER)
        )
        steps_cls = _STEPS_OF_MODEL_TYPE.get(trainer.get(_MODEL_TYPE, 1))
        if (
            not steps_cls
            or _UNUSED in piece_types
            or not normalizer.get(_ESCAPES_SPACES, 1)
        ):
            raise ValueError(
                "only unigram and BPE models that mark spaces and have no unused pieces are supported"
            )
        self._adds_space = normalizer.get(_DUMMY_PREFIX, 1)
        self._trims_spaces = normalizer.get(_TRIMS_SPACES, 1)

        ids, user_ids, byte_ids, surfaces, self._unknown = (
            {},
            {},
            {},
            [],
            processor.unk_id(),
        )
        for piece_id, piece_type in enumerate(piece_types):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            surfaces.append(
                {_NORMAL: piece, _USER_DEFINED: piece, _UNKNOWN: _UNKNOWN_TEXT}
                .get(piece_type, "")
                .encode()
            )
            if piece_type == _NORMAL:
                ids[piece] = piece_id
            elif piece_type == _USER_DEFINED:
                user_ids[piece] = piece_id
            elif piece_type == _BYTE:
                surfaces[-1] = bytes.fromhex(piece[3:5])
                byte_ids[surfaces[-1][0]] = piece_id
        self._kinds = np.array(piece_types)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )
        self._stand_ins = _Placeholders(user_ids, byte_ids, ids) if user_ids else None
        if self._stand_ins:
            ids |= self._stand_ins.ids
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(piece_types))]
        )
        self.lattice = PieceLattice(
            steps_cls(ids, scores, self._unknown), len(piece_types), self._unknown
        )

        # Two bytes that are never adjacent in a piece force a split: every path splits there, leaving a single state.
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for encoded in (np.frombuffer(piece.encode(), np.uint8) for piece in ids):
            self._is_cut[encoded[:-1], encoded[1:]] = False

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, producing valid UTF-8 with plain spaces and placeholders for the lattice."""
        mark = _SPACE_MARK.encode()
        normalized = [
            self._library.normalize(text).replace(mark, b" ") if text else b""
            for text in iter_values(texts)
        ]
        return pa.array(
            (
                map(self._stand_ins.put_into, normalized)
                if self._stand_ins
                else normalized
            ),
            pa.large_binary(),
        )

    def best_ids(self, normalized: pa.Array) -> Ragged:
        """Return the piece IDs along the best path through each normalized text."""
        return self._cache.encode(normalized, self._cuts, self._encode_words)

    def finished(self, ids: Ragged) -> Ragged:
        """Finalize the IDs of complete documents by collapsing consecutive unknown IDs into one."""
        if len(self._byte_ids):
            return ids
        repeats = (
            np.flatnonzero(
                (ids.values[1:] == self._unknown) & (ids.values[:-1] == self._unknown)
            )
            + 1
        )
        repeats = np.setdiff1d(repeats, ids.offsets)
        return Ragged(
            ids.offsets - np.searchsorted(repeats, ids.offsets),
            np.delete(ids.values, repeats),
        )

    def transfer_matrices(self, chunks: Sequence[TextChunk]) -> list[np.ndarray]:
        """Return each chunk's transfer matrix, up to an additive constant shared by all its paths.

        All paths agree between a chunk's first and last forced split, so only the text outside that range is searched.
        """
        parts_by_chunk = {chunk: self._outer_parts(chunk) for chunk in chunks}
        unique_parts = list(
            {part: None for parts in parts_by_chunk.values() for part in parts}
        )
        matrix_by_part = dict(
            zip(unique_parts, self.lattice.transfer_matrices(unique_parts))
        )
        chunk_mats = (
            [matrix_by_part[part] for part in parts_by_chunk[chunk]] for chunk in chunks
        )
        return [
            mats[0] if len(mats) == 1 else mats[0].max(axis=1, keepdims=True) + mats[1]
            for mats in chunk_mats
        ]

    def decode(self, ids: Ragged) -> list[str]:
        """Decode IDs to text. Out-of-vocabulary IDs become the unknown piece, and invalid UTF-8 bytes become U+FFFD."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._kinds))
        piece_ids = np.where(in_vocab, ids.values, self._unknown).astype(
            np.int32, copy=False
        )
        surfaces = to_byte_rows(self._surfaces.take(piece_ids))
        raw_texts = to_binary_column(
            Ragged(surfaces.offsets[ids.offsets], surfaces.values)
        )
        texts = []
        for row_piece_ids, raw in zip(
            np.split(piece_ids, ids.offsets[1:-1]), iter_values(raw_texts)
        ):
            if self._adds_space or self._trims_spaces:
                raw = raw[self._n_leading_spaces(row_piece_ids) :]
            try:
                texts.append(raw.decode())
            except UnicodeDecodeError:
                texts.append(
                    raw.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                )
        return texts

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def _n_leading_spaces(self, piece_ids: np.ndarray) -> int:
        """Count the leading spaces to strip when decoding.

        The first piece's leading space is stripped. If the model trims spaces, this repeats until a piece yields text.
        """
        n_spaces = 0
        for piece_id in piece_ids:
            surface = self._surfaces[piece_id].as_py()
            strip_space = surface.startswith(b" ") and self._kinds[piece_id] in (
                _NORMAL,
                _USER_DEFINED,
            )
            n_spaces += strip_space
            if len(surface) > (strip_space and self._trims_spaces):
                break
        return n_spaces

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return self._is_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _outer_parts(self, chunk: TextChunk) -> tuple[TextChunk, ...]:
        window, begin, end = chunk
        chunk_bytes = window[begin:end].encode()
        if not len(
            splits := np.flatnonzero(self._cuts(np.frombuffer(chunk_bytes, np.uint8)))
            + 1
        ):
            return (chunk,)
        first = begin + len(chunk_bytes[: splits[0]].decode())
        last = end - len(chunk_bytes[splits[-1] :].decode())
        return TextChunk(window[:first], begin, first), TextChunk(
            window[last:], 0, end - last
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        batches = []
        for start, stop in chunk_bounds(to_byte_rows(words).lengths, LATTICE_CHARS):
            paths = self.lattice.best_paths(texts[start:stop])
            ends = self.lattice.backtrace(paths)
            ids = paths.last_pieces[ends]
            token_counts = np.ones(len(ends), np.int64)
            if len(self._byte_ids) and len(
                unk_indices := np.flatnonzero(ids == self._unknown)
            ):
                fallback_bytes = [
                    chr(char).encode() for char in paths.chars[ends[unk_indices] - 1]
                ]
                token_counts[unk_indices] = list(map(len, fallback_bytes))
                ids = np.repeat(ids, token_counts)
                ids[ids == self._unknown] = self._byte_ids[
                    np.frombuffer(b"".join(fallback_bytes), np.uint8)
                ]
            offsets = np.append(
                0, np.cumsum(token_counts)[np.searchsorted(ends, paths.ends)]
            )
            batches.append(Ragged(offsets, ids).to_arrow())
        return Ragged.from_arrow(pa.chunked_array(batches, pa.list_(pa.int32())))
