import hashlib
import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from kioskflow.llm.infilling.fill_in_middle import FillInMiddle
from kioskflow.llm.infilling.frames import (
    FrameCodec,
    FrameReader,
    SeekableFrameReader,
    decompress_text,
    encode_frames,
)
from tests.llm.corpus import (
    create_documents_df,
    has_passthrough_columns,
    generate_text,
    collect_dicts,
    add_conflicting_columns,
)

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id: int | None, text: str) -> tuple:
    units = UNIT_PATTERN.findall(text)
    digest = sha256(f"42:{doc_id}")
    split_hash_a, split_hash_b, apply_hash, format_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or apply_hash % 100 >= 50
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(
        (split_hash_a % (len(units) + 1), split_hash_b % (len(units) + 1))
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if format_hash % 100 < 80:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(deadline=None, database=None)
@given(st.text("ab \n\x0b\xa0é漢😀", max_size=30), st.integers(4, 12))
def test_frames_can_be_split_at_any_unit_boundary(text, frame_bytes):
    codec = FrameCodec()
    units = UNIT_PATTERN.findall(text)
    reader = SeekableFrameReader(
        *encode_frames(text.encode(), frame_bytes, codec), codec
    )
    assert reader.units == len(units) and reader.sha256() == sha256(text)
    assert all(0 < len(content) <= frame_bytes for content in reader.stream())
    for num_units in range(len(units) + 1):
        prefix = "".join(units[:num_units])
        assert reader.after(num_units) == (len(prefix.encode()), len(prefix))
        suffix_reader = FrameReader(
            reader.between(len(prefix.encode()), reader.size), codec
        )
        assert b"".join(suffix_reader.stream()).decode() == text[len(prefix) :]


def test_decompresses_only_frames_at_split_points():
    codec = FrameCodec()
    encoded = encode_frames(generate_text(random.Random(0), 5000).encode(), 256, codec)
    reader, codec.open = SeekableFrameReader(*encoded, codec), Mock(wraps=codec.open)
    middle = reader.between(reader.after(1000).bytes, reader.after(4000).bytes)
    assert len({call.args for call in codec.open.call_args_list}) == 2
    assert len(middle) > 50 and set(middle[1:-1]) <= set(encoded[0])


def test_restores_text_regardless_of_frame_boundaries():
    codec = FrameCodec()
    output = FrameReader(
        encode_frames("<S> end<<P>é <M<M>> middle".encode(), 4, codec)[0], codec
    )
    restored = FrameReader(FillInMiddle().restore(output, "spm"), codec)
    assert b"".join(restored.stream()).decode() == "é <M> middle end<"


@pytest.mark.parametrize("frame_bytes", [16, 2**13])
def test_transform_matches_reference_implementation(spark, frame_bytes):
    rng = random.Random(1)
    edge_cases = [
        None,
        "",
        " \t\n",
        "word",
        " both ends \n",
        "has <M>",
        "ends in <P",
        "é" * 9000,
    ]
    texts = [
        *edge_cases * 8,
        *(generate_text(rng, rng.randrange(80)) for _ in range(100)),
    ]
    rows = [
        *enumerate([*texts, *[generate_text(rng, 30_000)] * 4]),
        (None, "no id"),
        *[(3, "a b c")] * 2,
    ]
    output_cols = "form", "framed", "n_units"
    docs = add_conflicting_columns(create_documents_df(spark, rows), *output_cols)
    infilling = FillInMiddle()
    stored_df = infilling.store(
        docs.withColumn("given", docs["text"]), frame_bytes=frame_bytes
    )
    result_df = infilling.transform(stored_df)
    actual = collect_dicts(
        result_df.withColumn("output", decompress_text(result_df, "output_frames"))
    )

    assert Counter((row["doc_id"], row["given"]) for row in actual) == Counter(rows)
    assert has_passthrough_columns(actual) and {row["form"] for row in actual} == {
        "plain",
        "psm",
        "spm",
    }
    for row in actual:
        text = row["given"] or ""
        columns = ("n_units", "form", "prefix_chars", "middle_chars")
        assert (*map(row.get, columns), row["output"]) == reference_infill(
            row["doc_id"], text
        )
        assert row["output_sha256"] == sha256(row["output"])
        assert row["restored_sha256"] == sha256(text)
        stream = zstandard.ZstdDecompressor().stream_reader(
            b"".join(row["output_frames"])
        )
        assert stream.read().decode() == row["output"]


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "S"), ("<", "<M>", "S"), ("aa", "b", "c")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinel"):
        FillInMiddle(sentinels=sentinels)


def test_handles_empty_input(spark):
    infilling = FillInMiddle()
    assert (
        collect_dicts(
            infilling.transform(infilling.store(create_documents_df(spark, [])))
        )
        == []
    )
