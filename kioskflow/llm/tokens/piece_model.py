"""Parse a SentencePiece model file and convert it for the `tokenizers` library."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers from SentencePiece's public protobuf schema, grouped by message.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALISER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_ALGORITHM = 3
TRAINER_MARKER_LAST = 24
TRAINER_BYTE_FALLBACK = 35
TRAINER_UNKNOWN_TEXT = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5

# Protocol Buffers wire types.
VARINT, FIXED_64, DELIMITED, FIXED_32 = 0, 1, 2, 5


class ModelType(IntEnum):
    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


class Message:
    """The fields of a serialised Protocol Buffers message, keyed by field number."""

    def __init__(self, data: bytes) -> None:
        self._fields = defaultdict(list)
        offset = 0
        while offset < len(data):
            tag, offset = _read_varint(data, offset)
            if tag & 7 == VARINT:
                value, offset = _read_varint(data, offset)
            else:
                size, offset = _read_field_size(tag & 7, data, offset)
                value = data[offset : offset + size]
                offset = offset + size
            self._fields[tag >> 3].append(value)
        if offset > len(data):
            raise ValueError("The model file is cut short")

    def repeated(self, field_number: int) -> list["Message"]:
        return [Message(data) for data in self._fields[field_number]]

    def message(self, field_number: int) -> "Message":
        return Message(b"".join(self._fields[field_number]))

    def value(self, field_number: int, default: int | bytes) -> int | bytes:
        return self._fields[field_number][-1] if self._fields[field_number] else default


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[Piece, ...]
    algorithm: ModelType
    byte_fallback: bool
    unknown_text: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        """Parse a unigram or BPE model that prefixes words with a space marker; reject any other."""
        model = Message(data)
        trainer = model.message(MODEL_TRAINER)
        normaliser = model.message(MODEL_NORMALISER)
        if trainer.value(TRAINER_MARKER_LAST, 0) or not normaliser.value(
            ESCAPE_SPACES, 1
        ):
            raise ValueError(
                "Only models with a metaspace marker before each word are supported"
            )
        pieces = tuple(
            Piece(
                piece.value(PIECE_TEXT, b"").decode(),
                *struct.unpack("<f", piece.value(PIECE_SCORE, bytes(4))),
                PieceType(piece.value(PIECE_KIND, PieceType.NORMAL)),
            )
            for piece in model.repeated(MODEL_PIECES)
        )
        return cls(
            pieces,
            ModelType(trainer.value(TRAINER_ALGORITHM, ModelType.UNIGRAM)),
            bool(trainer.value(TRAINER_BYTE_FALLBACK, 0)),
            trainer.value(
                TRAINER_UNKNOWN_TEXT, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
            normaliser.value(CHARACTER_MAP, b""),
            bool(normaliser.value(DUMMY_PREFIX, 1)),
            bool(normaliser.value(SQUEEZE_SPACES, 1)),
        )

    @property
    def is_lossless(self) -> bool:
        """Whether the model neither normalises text nor emits unknown tokens."""
        return self.byte_fallback and not self.character_map and not self.squeeze_spaces

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == PieceType.BYTE:
            return bytes.fromhex(piece.text[3:5])
        special_surfaces = {PieceType.CONTROL: "", PieceType.UNKNOWN: self.unknown_text}
        return special_surfaces.get(
            piece.kind, piece.text.replace(SPACE_MARKER, " ")
        ).encode()

    def to_tokenizer(self) -> Tokenizer:
        is_unigram = self.algorithm == ModelType.UNIGRAM
        tokenizer = Tokenizer(self._unigram() if is_unigram else self._bpe())
        tokenizer.normalizer = self._normaliser()
        tokenizer.pre_tokenizer = self._pre_tokenizer()
        tokenizer.decoder = self._decoder()
        return tokenizer

    def _pre_tokenizer(self) -> pre_tokenizers.PreTokenizer:
        steps = []
        if user_defined := [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]:
            longest_first = sorted(user_defined, key=len, reverse=True)
            escaped = (
                "".join(f"\\x{{{ord(char):x}}}" for char in text)
                for text in longest_first
            )
            steps.append(pre_tokenizers.Split(Regex("|".join(escaped)), "isolated"))
        if self.algorithm == ModelType.UNIGRAM and self.byte_fallback:
            # Split literal text such as "<0x41>", which would otherwise match the byte piece.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        return pre_tokenizers.Sequence(steps)

    def _normaliser(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _decoder(self) -> decoders.Decoder:
        unknown_token = self._names()[self._unknown_id()]
        steps = [
            decoders.Replace(
                unknown_token, self.unknown_text.replace(" ", SPACE_MARKER)
            ),
            decoders.Replace(Regex(r"\A .*"), ""),
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        return decoders.Sequence(
            [*steps, decoders.Strip(" ", int(self.dummy_prefix), 0)]
        )

    def _names(self) -> list[str]:
        """Return the token strings, with a leading space on those that input must never match.

        Normalised text contains no spaces, so it cannot match these tokens.
        """
        unmatchable_types = (PieceType.CONTROL, PieceType.UNKNOWN, PieceType.UNUSED)
        return [
            " " * (piece.kind in unmatchable_types) + piece.text
            for piece in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Model:
        vocabulary = list(
            zip(self._names(), (piece.score for piece in self.pieces), strict=True)
        )
        return models.Unigram(vocabulary, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build a BPE model that merges any two pieces forming a third, ranked by that piece's score.

        SentencePiece breaks ties by taking the leftmost pair. Ties occur among runs of space
        markers, where preferring the longest left piece has the same effect.
        """
        tokens = self._names()
        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        merges = sorted(
            (-piece.score, -split, piece.text[:split], piece.text[split:])
            for piece in self.pieces
            if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
            for split in range(1, len(piece.text))
            if piece.text[:split] in vocabulary and piece.text[split:] in vocabulary
        )
        return models.BPE(
            vocabulary,
            [merge[2:] for merge in merges],
            unk_token=tokens[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=any(
                piece.kind == PieceType.USER_DEFINED for piece in self.pieces
            ),
        )


def disable_dummy_prefix(model_file: bytes) -> bytes:
    """Return the serialised model with its dummy prefix (the leading space marker) disabled.

    Appending the setting is enough, since later protobuf fields override earlier ones.
    """
    override = bytes([DUMMY_PREFIX << 3 | VARINT, 0])
    return (
        model_file
        + bytes([MODEL_NORMALISER << 3 | DELIMITED, len(override)])
        + override
    )


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("The model file has a broken number")


def _read_field_size(wire_type: int, data: bytes, offset: int) -> tuple[int, int]:
    if wire_type == DELIMITED:
        return _read_varint(data, offset)
    if wire_type in (FIXED_32, FIXED_64):
        return 4 if wire_type == FIXED_32 else 8, offset
    raise ValueError(f"The model file has a field of unknown wire type {wire_type}")
