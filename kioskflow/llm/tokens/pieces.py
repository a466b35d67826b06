"""SentencePiece encoding and decoding with `tokenizers`, checked against the reference library."""

import codecs
from array import array
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kioskflow.llm.core.batches import (
    Columns,
    apply_arrow_udf,
    sanitise_text,
    with_struct_fields,
)
from kioskflow.llm.core.texts import unflatten_bytes, flatten_bytes
from kioskflow.llm.tokens import words
from kioskflow.llm.tokens.piece_model import (
    SPACE_MARKER,
    PieceType,
    PieceModel,
    disable_dummy_prefix,
)

# A converted model must match the reference library on these inputs before it is used.
PARITY_PROBES = (
    "",
    " ",
    "Plain words, 1234.5 and signs!",
    "  two spaces  \n\ta line break and a tab ",
    "a" + " " * 37 + "b",
    "Größe ﬁ Ⅳ привет 漢字 \N{GRINNING FACE}",
    "<s> </s> <unk>",
)

# Python emits one U+FFFD per invalid byte sequence, whereas SentencePiece emits one per byte.
REPLACE_EACH_BYTE = "kioskflow-replace-each-byte"
codecs.register_error(REPLACE_EACH_BYTE, lambda error: ("�", error.start + 1))

# A word's token ids as packed 32-bit integers, and whether the backend and reference disagree.
ENCODED_WORD = pa.struct({"ids": pa.binary(), "differs": pa.bool_()})


class PieceCodec:
    """Encode and decode Arrow batches with a SentencePiece model."""

    def __init__(self, model_file: bytes) -> None:
        model = PieceModel.parse(model_file)
        self._cuts = _build_split_table(model) if model.is_lossless else None
        # Words are encoded separately, but only the first word of a text must get the dummy prefix.
        self._prefix = " " * (model.is_lossless and model.dummy_prefix)
        word_model_file = (
            disable_dummy_prefix(model_file) if self._prefix else model_file
        )
        self._backend = PieceModel.parse(word_model_file).to_tokenizer()
        self._original_for_words = SentencePieceProcessor(model_proto=word_model_file)
        self._original = SentencePieceProcessor(model_proto=model_file)
        self._memo = words.WordCache(self._encode_words, ENCODED_WORD)

        # The second half of `_surfaces` holds each piece's decoded form at the start of a text.
        inner_surfaces = [model.surface(piece) for piece in model.pieces]
        strips_marker = model.dummy_prefix or model.squeeze_spaces
        leading_surfaces = [
            surface[strips_marker and piece.text.startswith(SPACE_MARKER) :]
            for surface, piece in zip(inner_surfaces, model.pieces, strict=True)
        ]
        self._surfaces = pa.array(inner_surfaces + leading_surfaces, pa.large_binary())
        self._is_shown = np.array(
            [piece.kind != PieceType.CONTROL for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids and whether the backend matches the reference on every word.

        On a mismatch, the word gets the reference library's ids.
        """
        word_batch = self._words(texts)
        packed_ids, mismatches = self._memo(word_batch.distinct).flatten()
        data, offsets = flatten_bytes(
            packed_ids.cast(pa.large_binary()).take(word_batch.codes)
        )
        ids = pa.ListArray.from_arrays(
            offsets[word_batch.bounds] // 4, data.view(np.int32)
        )
        return ids, word_batch.sums(mismatches) == 0

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids. Null or out-of-range ids decode as the unknown piece."""
        vocab_size = len(self._is_shown)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._original.unk_id())
        list_offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        visible_positions = np.append(np.flatnonzero(self._is_shown[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, list_offsets[:-1])
        ]
        ids[first_visible[first_visible < list_offsets[1:]]] += vocab_size
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = unflatten_bytes(data, byte_offsets[list_offsets]).to_pylist()
        return [text.decode(errors=REPLACE_EACH_BYTE) for text in texts]

    def verify(self) -> None:
        """Raise unless `PARITY_PROBES` encode and decode as whole texts do in the reference library."""
        expected_ids = self._original.encode(list(PARITY_PROBES), num_threads=1)
        ids, parity = self.encode(pa.array(PARITY_PROBES))
        expected_texts = [
            self._original.decode(probe_ids) for probe_ids in expected_ids
        ]
        if (
            not parity.all()
            or ids.to_pylist() != expected_ids
            or self.decode(ids) != expected_texts
        ):
            raise ValueError("The rebuilt model does not behave as SentencePiece does")

    def _words(self, texts: pa.Array) -> words.WordBatch:
        if self._cuts is None:
            return words.texts_as_single_words(texts)
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
        texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return words.split_words(texts, partial(words.neighbours_in, self._cuts))

    def _encode_words(self, segments: list[str]) -> list[tuple[bytes, bool]]:
        encodings = self._backend.encode_batch_fast(segments, add_special_tokens=False)
        backend_ids = (encoding.ids for encoding in encodings)
        reference_ids = self._original_for_words.encode(segments, num_threads=1)
        return [
            (array("i", expected).tobytes(), actual != expected)
            for actual, expected in zip(backend_ids, reference_ids)
        ]


def encode_pieces(
    docs: DataFrame,
    model_path: str | Path,
    *,
    text_column: str = "text",
    threads: int = 2,
) -> DataFrame:
    """Encode each text without truncation, adding or overwriting these columns:

    - `token_ids`, without BOS or EOS tokens, and their count `n_tokens`;
    - `parity`: whether the SentencePiece library gives the same ids for every word. On a mismatch
      the word gets the library's ids, so incorrect ids never reach the output;
    - `round_trip`: whether the ids decode back to the text. This may be false for a model that
      normalises its input.

    All rows are preserved, duplicate rows get the same result, and empty input gives empty output.
    Null text is treated as empty and has no ids. Control piece names in the input are encoded as
    ordinary text. Each task encodes with `threads` threads.
    """
    model_file = _validate_and_broadcast_model(docs, model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        words.configure_thread_pool(threads)
        codec = _codec(model_file.value)
        ids, parity = codec.encode(texts)
        round_trip = pc.equal(pa.array(codec.decode(ids), texts.type), texts)
        return ids, ids.value_lengths(), parity, round_trip

    schema = "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    return with_struct_fields(
        docs, apply_arrow_udf(docs, [sanitise_text(text_column)], encode_batch, schema)
    )


def decode_pieces(
    df: DataFrame, model_path: str | Path, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded_text` column, overwriting any existing one.

    A null list is treated as empty. Control pieces decode to an empty string, null or out-of-range
    ids to the unknown piece, and byte pieces that are not valid UTF-8 to U+FFFD.
    """
    model_file = _validate_and_broadcast_model(df, model_path)

    def decode_batch(id_lists: pa.Array) -> Columns:
        return [_codec(model_file.value).decode(id_lists)]

    ids = F.col(ids_column).cast("array<long>")
    return with_struct_fields(
        df, apply_arrow_udf(df, [ids], decode_batch, "decoded_text string")
    )


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Return a table of byte pairs that are safe to split: never adjacent within a piece or character."""
    texts = [
        piece.text
        for piece in model.pieces
        if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
    ]
    unescaped_texts = (text.replace(SPACE_MARKER, " ") for text in texts)
    is_char_boundary = np.broadcast_to(np.arange(256) >> 6 != 0b10, (256, 256))
    return words.forbid_splits_within(
        is_char_boundary, [*texts, *unescaped_texts, f" {SPACE_MARKER} "]
    )


def _validate_and_broadcast_model(df: DataFrame, model_path: str | Path) -> Broadcast:
    model_file = Path(model_path).read_bytes()
    _codec(model_file).verify()
    return df.sparkSession.sparkContext.broadcast(model_file)


@lru_cache(maxsize=1)
def _codec(model_file: bytes) -> PieceCodec:
    return PieceCodec(model_file)
