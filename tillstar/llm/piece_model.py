"""SentencePiece encoding and decoding, with byte offsets into the source text.

This module normalises, aligns and decodes whole batches. The ``sentencepiece`` library runs with
its own normalisation disabled and only tokenizes each distinct normalised word.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillstar.llm.arrays import Texts, sizes_to_offsets
from tillstar.llm.normalization import SPACE_MARK, CharacterMap, Normalizer
from tillstar.llm.word_cache import WordCache

# Protobuf field numbers in the model file, for the model, trainer and normaliser messages.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_SPACE_AS_SUFFIX, _BYTE_FALLBACK = 24, 35
_CHARACTER_MAP = 2
_ADD_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_PIECE_TYPE, _USER_DEFINED = 3, 4
# Appending this to a model clears the three normaliser settings, as protobuf keeps the last value.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class EncodedTexts(NamedTuple):
    """Flattened token ids of a batch, per-text offsets into them, and each token's source span."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PieceModel:
    """Encoder and decoder built from a serialized ``.model`` file.

    Raises ``ValueError`` unless the model uses byte fallback, treats spaces as word prefixes, has
    no denormaliser, and does not combine a character map with user-defined pieces.
    """

    def __init__(self, serialized: bytes) -> None:
        fields = list(_fields(serialized))
        trainer_spec, normalizer_spec, denormalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        character_map = normalizer_spec.get(_CHARACTER_MAP, b"")
        pieces = (_fields(value) for number, value in fields if number == _PIECE)
        if (
            not trainer_spec.get(_BYTE_FALLBACK)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or denormalizer_spec.get(_CHARACTER_MAP)
            or (
                character_map
                and any((_PIECE_TYPE, _USER_DEFINED) in piece for piece in pieces)
            )
        ):
            raise ValueError("this kind of SentencePiece model is not supported")
        self._serialized = serialized
        self._normalizer = Normalizer(
            CharacterMap(character_map),
            add_leading_space=bool(normalizer_spec.get(_ADD_LEADING_SPACE, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    def encode(self, texts: Texts) -> EncodedTexts:
        """Encode ``texts`` into token ids, each with its byte span in the source text.

        If a character or mapped sequence produces several tokens, the last one gets its span.
        """
        normalized, source_offsets, text_ends = self._normalizer.normalize(texts)
        ids, bounds = self._cache.encode(normalized)
        starts = source_offsets[sizes_to_offsets(self._sizes[ids])[:-1]]
        ends = np.roll(starts, -1)
        counts = np.diff(bounds)
        ends[bounds[1:][counts > 0] - 1] = text_ends[counts > 0]
        text_starts = np.repeat(texts.bounds[:-1].astype(np.int32), counts)
        return EncodedTexts(ids, bounds, starts - text_starts, ends - text_starts)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode each sequence in ``ids``, treating out-of-vocabulary ids as the unknown token."""
        ids = np.where(
            (ids >= 0) & (ids < len(self._sizes)), ids, self._processor.unk_id()
        )
        data, offsets = Texts.of(self._surfaces.take(ids))
        texts = []
        for first, end in zip(bounds[:-1], bounds[1:]):
            start = offsets[first] + self._added_spaces(ids[first:end])
            # Control tokens have no bytes, but the byte tokens on either side decode separately.
            splits = [
                start,
                *offsets[first:end][self._sizes[ids[first:end]] == 0],
                offsets[end],
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[max(a, start) : b])
                    for a, b in zip(splits, splits[1:])
                )
            )
        return texts

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces in these tokens that can only come from normalisation."""
        squeeze_spaces = self._normalizer.squeeze_spaces
        n_spaces = 0
        if squeeze_spaces or self._normalizer.add_leading_space:
            for token_id in (
                int(token_id) for token_id in ids if self._sizes[token_id]
            ):
                piece = self._processor.id_to_piece(token_id)
                n_spaces += piece.startswith(SPACE_MARK)
                if not (squeeze_spaces and piece == SPACE_MARK):
                    break
        return n_spaces

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_separator = (data == ord(" ")) & self._splits_at_spaces
        return np.flatnonzero(is_separator[1:] > is_separator[:-1]) + 1

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized + _NO_NORMALIZATION)

    @cached_property
    def _cache(self) -> WordCache:
        tokenize = partial(self._processor.encode, num_threads=1)
        return WordCache(tokenize, self._sizes, self._word_starts)

    @cached_property
    def _surfaces(self) -> pa.LargeBinaryArray:
        """The decoded bytes of each token, indexed by token id."""
        processor = self._processor

        def decode_token(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            if processor.is_control(token_id) or processor.is_unknown(token_id):
                return processor.decode([token_id]).encode()
            return piece.replace(SPACE_MARK, " ").encode()

        return pa.array(
            map(decode_token, range(processor.piece_size())), pa.large_binary()
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.diff(Texts.of(self._surfaces).bounds)

    @cached_property
    def _splits_at_spaces(self) -> bool:
        """Whether splitting at spaces is safe, i.e. no token has a space after a non-space."""
        surfaces = self._surfaces.to_pylist()
        del surfaces[self._processor.unk_id()]
        return not any(b" " in surface.lstrip(b" ") for surface in surfaces)


def _decode_utf8(data: np.ndarray) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Parse a protobuf message into ``(field_number, value)`` pairs."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else (byte & 0x7F) | read_varint() << 7

    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            yield number, stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
