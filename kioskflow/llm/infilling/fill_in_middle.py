"""The fill-in-the-middle (FIM) transformation of Bavarian et al. (2022), on compressed frames.

Each text is split into prefix, middle and suffix, and the middle is moved to the end. The corpus is
compressed once and can then be transformed with any seed. Splitting a text decompresses at most two
of its frames; the rest are copied to the output unchanged. Rows are processed independently, so no
shuffle is needed.
"""

import hashlib
import struct
from dataclasses import dataclass
from itertools import pairwise, permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import (
    Columns,
    apply_arrow_udf,
    sanitise_text,
    with_struct_fields,
)
from kioskflow.llm.infilling.frames import (
    FrameCodec,
    FrameReader,
    SeekableFrameReader,
    compress_text,
)

PREFIX, MIDDLE, SUFFIX = range(3)
PLAIN = "plain"
PART_ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

OUTPUT_SCHEMA = (
    "n_units long, form string, prefix_chars long, middle_chars long, "
    "output_frames array<binary>, output_sha256 string, restored_sha256 string"
)


@dataclass(frozen=True)
class FillInMiddle:
    # Percentage of texts to transform, and percentage of those that use suffix-first (SPM) order.
    rate_percent: int = 50
    suffix_first_percent: int = 80
    seed: int = 42
    # Sentinel tokens inserted before the prefix, middle and suffix, respectively.
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        first_chars = {s[:1] for s in self.sentinels}
        tails = [s[1:] for s in self.sentinels]
        has_prefix_conflict = any(
            a.startswith(b) for a, b in permutations(self.sentinels, 2)
        )
        if has_prefix_conflict or not first_chars.isdisjoint("".join(tails)):
            raise ValueError(
                "No sentinel may begin another, nor hold a first character further on"
            )

    def store(
        self, docs_df: DataFrame, *, text_column: str = "text", frame_bytes: int = 2**13
    ) -> DataFrame:
        """Replace the text column with a compressed `framed` struct, overwriting any existing one.

        The struct contains the frames, their cumulative counts and a `has_sentinel` flag. Null text
        is treated as empty. Write the result to storage to reuse it across transformations.
        """
        text = sanitise_text(text_column)
        has_sentinel = F.greatest(
            *(text.contains(sentinel) for sentinel in self.sentinels)
        )
        compressed = compress_text(docs_df, text, frame_bytes)
        nested_df = docs_df.select(
            F.struct("*").alias("row"),
            compressed.alias("framed"),
            has_sentinel.alias("mark"),
        )
        framed_with_flag = F.col("framed").withField("has_sentinel", F.col("mark"))
        updated_df = nested_df.select(
            F.col("row").withField("framed", framed_with_flag).alias("row")
        )
        return updated_df.select("row.*").drop(text_column)

    def transform(
        self, stored_df: DataFrame, *, id_column: str = "doc_id"
    ) -> DataFrame:
        """Apply FIM to the output of `store`, adding or replacing these columns:

        - `n_units`: the text length in units; splits only occur at unit boundaries;
        - `form`: `plain`, or the part order, `psm` or `spm`;
        - `prefix_chars` and `middle_chars`: part lengths in code points, null if plain;
        - `output_frames`: the parts, each preceded by its sentinel; see `frames.decompress_text`;
        - `output_sha256`: the checksum of the output;
        - `restored_sha256`: the checksum of the text rebuilt from only the output and form.

        The split points and form are derived from the SHA-256 of the seed and id, so duplicate rows
        and task retries get the same result. The split points may coincide, and any part may be
        empty. A text stays plain if it is empty, contains a sentinel or has a null id. Texts of any
        length are streamed one frame at a time. All rows are preserved, and empty input produces
        empty output.
        """

        def transform_batch(*columns: pa.Array) -> Columns:
            codec = FrameCodec()
            rows = zip(*(column.to_pylist() for column in columns), strict=True)
            return list(
                zip(*(self._rearranged(*row, codec) for row in rows), strict=True)
            )

        fields = [
            F.col("framed")[name] for name in ("frames", "unit_ends", "char_ends")
        ]
        sampling_key = F.when(
            ~F.col("framed")["has_sentinel"], F.col(id_column).cast("string")
        )
        return with_struct_fields(
            stored_df,
            apply_arrow_udf(
                stored_df, [*fields, sampling_key], transform_batch, OUTPUT_SCHEMA
            ),
        )

    def restore(self, output: FrameReader, form: str) -> list[bytes]:
        """Invert the transformation of `output` and return the frames of the original text."""
        if form == PLAIN:
            return output.between(0, output.size)
        sentinels = [self.sentinels[part].encode() for part in PART_ORDERS[form]]
        bounds = pairwise([*map(output.index, sentinels), output.size])
        parts = [
            output.between(start + len(sentinel), end)
            for sentinel, (start, end) in zip(sentinels, bounds)
        ]
        return [
            frame
            for _, frames in sorted(zip(PART_ORDERS[form], parts))
            for frame in frames
        ]

    def _rearranged(
        self,
        frames: list,
        unit_ends: list,
        char_ends: list,
        sampling_key: str | None,
        codec: FrameCodec,
    ) -> tuple:
        reader = SeekableFrameReader(frames, unit_ends, char_ends, codec)
        form, split_points = self._draw(sampling_key, reader.units)
        lengths = None, None
        if form != PLAIN:
            prefix_end, middle_end = map(reader.after, split_points)
            lengths = prefix_end.chars, middle_end.chars - prefix_end.chars
            offsets = (0, prefix_end.bytes, middle_end.bytes, reader.size)
            frames = []
            for part in PART_ORDERS[form]:
                frames.append(codec.compress(self.sentinels[part].encode()))
                frames += reader.between(offsets[part], offsets[part + 1])
        output = FrameReader(frames, codec)
        restored = FrameReader(self.restore(output, form), codec)
        return reader.units, form, *lengths, frames, output.sha256(), restored.sha256()

    def _draw(self, sampling_key: str | None, num_units: int) -> tuple[str, list[int]]:
        """Deterministically sample the form and the unit offsets where the prefix and middle end."""
        if sampling_key is None or num_units == 0:
            return PLAIN, []
        digest = hashlib.sha256(f"{self.seed}:{sampling_key}".encode()).digest()
        *split_hashes, rate_hash, form_hash = struct.unpack_from(">4I", digest)
        if rate_hash % 100 >= self.rate_percent:
            return PLAIN, []
        form = "spm" if form_hash % 100 < self.suffix_first_percent else "psm"
        return form, sorted(split_hash % (num_units + 1) for split_hash in split_hashes)
