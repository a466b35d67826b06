"""Text stored as independent Zstandard frames, so it can be sliced without full decompression.

Length is measured in *units*: a word with its leading ASCII whitespace, or the trailing whitespace
of the text. Frames never split a character but may split a unit, which keeps their size bounded.
Concatenating a text's frames gives a standard Zstandard stream that any decoder can read.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import Columns, apply_arrow_udf
from kioskflow.llm.core.texts import NON_WHITESPACE_BYTES

FRAMES_SCHEMA = "frames array<binary>, unit_ends array<long>, char_ends array<long>"

MAX_CHARACTER_BYTES = 4

# A non-whitespace byte followed by whitespace, after translation with `NON_WHITESPACE_BYTES`.
UNIT_END_PATTERN = b"\x01\x00"


class FrameCodec:
    """Compresses and decompresses frames. Expensive to create and not thread-safe."""

    def __init__(self) -> None:
        self.compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self.open = zstandard.ZstdDecompressor().decompress


class TextPosition(NamedTuple):
    """An offset into a text, in both bytes and characters."""

    bytes: int
    chars: int


class FrameReader:
    """Reads compressed text one frame at a time."""

    def __init__(self, frames: list[bytes], codec: FrameCodec) -> None:
        self._frames, self._codec = frames, codec
        self._starts = [0, *accumulate(map(zstandard.frame_content_size, frames))]
        self.size = self._starts[-1]

    def stream(self) -> Iterator[bytes]:
        return map(self._codec.open, self._frames)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for content in self.stream():
            digest.update(content)
        return digest.hexdigest()

    def index(self, pattern: bytes) -> int:
        """Return the byte offset of the first occurrence of `pattern`, which may span frames."""
        overlap = b""
        for start, content in zip(self._starts, self.stream(), strict=False):
            if (match_offset := (overlap + content).find(pattern)) >= 0:
                return start - len(overlap) + match_offset
            overlap = (overlap + content)[-len(pattern) :]
        raise ValueError(f"The text does not hold {pattern!r}")

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the frames for a byte range, recompressing only the partially covered ones."""
        frames = []
        idx = bisect_right(self._starts, start) - 1
        while start < stop:
            frame, (frame_start, frame_end) = (
                self._frames[idx],
                self._starts[idx : idx + 2],
            )
            if start > frame_start or stop < frame_end:
                frame = self._codec.compress(
                    self._codec.open(frame)[start - frame_start : stop - frame_start]
                )
            frames.append(frame)
            start, idx = frame_end, idx + 1
        return frames


class SeekableFrameReader(FrameReader):
    """A frame reader indexed by the cumulative unit and character counts at each frame's end."""

    def __init__(
        self,
        frames: list[bytes],
        unit_ends: list[int],
        char_ends: list[int],
        codec: FrameCodec,
    ) -> None:
        super().__init__(frames, codec)
        self._units_before = [0, *unit_ends]
        self._chars_before = [0, *char_ends]
        self.units = self._units_before[-1]

    def after(self, num_units: int) -> TextPosition:
        """Return the position after the first `num_units` units, decompressing at most one frame."""
        if num_units == 0:
            return TextPosition(0, 0)
        idx = bisect_left(self._units_before, num_units) - 1
        content = self._codec.open(self._frames[idx])
        in_word = np.frombuffer(content.translate(NON_WHITESPACE_BYTES), np.uint8)
        end_offsets = np.append(
            np.flatnonzero(in_word[:-1] > in_word[1:]) + 1, len(content)
        )
        prefix = content[: end_offsets[num_units - self._units_before[idx] - 1]]
        return TextPosition(
            self._starts[idx] + len(prefix),
            self._chars_before[idx] + len(prefix.decode()),
        )


def encode_frames(
    content: bytes, frame_bytes: int, codec: FrameCodec
) -> tuple[list, list, list]:
    """Compress UTF-8 text into the fields of `FRAMES_SCHEMA`. Empty text produces no frames."""
    frames = []
    unit_counts = []
    char_counts = []
    start = 0
    while start < len(content):
        end = min(start + frame_bytes, len(content))
        while end < len(content) and content[end] >> 6 == 0b10:
            end -= 1
        # Look ahead one byte to detect a unit ending at the frame boundary. The end of the text
        # always ends a unit.
        num_units = content[start : end + 1].translate(NON_WHITESPACE_BYTES).count(
            UNIT_END_PATTERN
        ) + (end == len(content))
        frames.append(codec.compress(content[start:end]))
        unit_counts.append(num_units)
        char_counts.append(len(content[start:end].decode()))
        start = end
    return frames, list(accumulate(unit_counts)), list(accumulate(char_counts))


def compress_text(df: DataFrame, text: Column, frame_bytes: int) -> Column:
    """Compress text into a `FRAMES_SCHEMA` struct, with at most `frame_bytes` of input per frame."""
    if frame_bytes < MAX_CHARACTER_BYTES:
        raise ValueError(
            f"A frame must have room for a character of {MAX_CHARACTER_BYTES} bytes"
        )

    def compress_batch(contents: pa.Array) -> Columns:
        codec = FrameCodec()
        return list(
            zip(
                *(
                    encode_frames(content, frame_bytes, codec)
                    for content in contents.to_pylist()
                )
            )
        )

    return apply_arrow_udf(df, [text.cast("binary")], compress_batch, FRAMES_SCHEMA)


def decompress_text(df: DataFrame, frames_column: str) -> Column:
    """Decompress a column of frames into text. Nulls become empty strings."""

    def decompress_batch(frame_lists: pa.Array) -> Columns:
        codec = FrameCodec()
        streams = (
            FrameReader(frames or [], codec).stream()
            for frames in frame_lists.to_pylist()
        )
        return [[b"".join(chunks).decode() for chunks in streams]]

    return apply_arrow_udf(df, [F.col(frames_column)], decompress_batch, "text string")[
        "text"
    ]
