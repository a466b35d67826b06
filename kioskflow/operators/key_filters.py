"""Scan-time filters that drop rows whose id would not match a downstream join.

Sack lines have no date, so a period's lines can only be selected by shipment id. Spark's runtime
filters can prune one side of a join by the other, but only within that join and for a small side.
A `KeyFilter` is built once, applies before any shuffle, and works at any size. It has two parts:

- a min/max range filter, which enables file skipping when ids are sequential;
- a Bloom filter, for when the range contains many other ids, which a single outlier can cause.

There are no false negatives. False positives are possible, so the join itself is still required.
"""

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kioskflow.sources.workspace import tabulate

# A filter isn't worth building if at most this multiple of the target ids could pass without it.
TOLERANCE = 1.2

# Blocked Bloom filter (Putze et al., 2007): each id sets one bit in each word of one block. With
# this many ids per block, the false positive rate is about 1 in 15,000.
BLOCK_WORDS = 8
IDS_PER_BLOCK = 20

# Caps the broadcast bit array at 64 MB.
MAX_BLOCKS = 2**20

# Above that capacity, ids are either bucketed into runs of consecutive values, which suits
# sequential ids, or set fewer bits each, which suits scattered ids.
RUN_LENGTHS = [16**power for power in range(1, 16)]
BITS_PER_RUN = [8, 4, 2, 1]


@dataclass(frozen=True)
class Layout:
    """Bloom filter parameters: `runs` buckets of `run_length` ids, each setting `bits` bits."""

    runs: int
    run_length: int = 1
    bits: int = BLOCK_WORDS

    @classmethod
    def best_for(cls, ids: DataFrame, count: int, span: int) -> "Layout | None":
        """Return the layout with the lowest pass rate over `span`, or None if none is selective."""
        capacity = MAX_BLOCKS * IDS_PER_BLOCK
        candidates = []
        if count <= capacity:
            return cls(count)
        bucket_counts = (
            F.approx_count_distinct(_key_bucket(ids[0], size), 0.1)
            for size in RUN_LENGTHS
        )
        for bucket_size, num_buckets in [
            (1, count),
            *zip(RUN_LENGTHS, ids.agg(*bucket_counts).first()),
        ]:
            candidates += [cls(num_buckets, bucket_size, bits) for bits in BITS_PER_RUN]
            if num_buckets <= capacity:
                break
        best_layout = min(candidates, key=lambda layout: layout.share_passing(span))
        return best_layout if TOLERANCE * best_layout.share_passing(span) < 1 else None

    @property
    def size(self) -> int:
        """The number of blocks."""
        return min(math.ceil(self.runs / IDS_PER_BLOCK), MAX_BLOCKS)

    def share_passing(self, span: int) -> float:
        """Estimate the fraction of `span` consecutive ids that pass, including false positives."""
        bucket_coverage = min(self.runs * self.run_length / span, 1)
        fill_ratio = -math.expm1(
            -self.runs * self.bits / (self.size * BLOCK_WORDS * 64)
        )
        return bucket_coverage + (1 - bucket_coverage) * fill_ratio**self.bits

    def places(self, key: Column) -> tuple[Column, dict[str, Column]]:
        """Return an id's block index and its bit mask per word column (0 for unused words)."""
        bucket = _key_bucket(key, self.run_length)
        words_per_bit = BLOCK_WORDS // self.bits
        digest = F.xxhash64(bucket)
        lane = F.shiftright(digest, 6 * BLOCK_WORDS).bitwiseAND(words_per_bit - 1)

        def build_mask(word_index: int) -> Column:
            is_used = (
                lane == word_index % words_per_bit if words_per_bit > 1 else F.lit(True)
            )
            bit_position = (
                F.shiftright(digest, 6 * word_index).bitwiseAND(63).cast("int")
            )
            return F.call_function("shiftleft", is_used.cast("long"), bit_position)

        masks = {f"_word_{index}": build_mask(index) for index in range(BLOCK_WORDS)}
        return F.pmod(F.hash(bucket), F.lit(self.size)), masks


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, stored as a table of its non-empty blocks."""

    blocks: DataFrame
    layout: Layout
    id_type: DataType

    @classmethod
    def of(cls, ids: DataFrame, layout: Layout) -> "BloomFilter":
        """Build a filter from the single-column DataFrame `ids`."""
        (field,) = ids.schema.fields
        block_index, masks = layout.places(F.col(field.name))
        word_aggs = (F.bit_or(mask).alias(word) for word, mask in masks.items())
        blocks = ids.dropna().groupBy(block_index.alias("_block")).agg(*word_aggs)
        return cls(tabulate(blocks), layout, field.dataType)

    def apply(self, rows: DataFrame, key: str) -> DataFrame:
        # Cast first, because equal numbers only hash to the same value if their types match.
        block_index, masks = self.layout.places(F.col(key).try_cast(self.id_type))
        bit_conditions = (
            F.col(word).bitwiseAND(mask) == mask for word, mask in masks.items()
        )
        return rows.join(
            F.broadcast(self.blocks),
            [block_index == F.col("_block"), *bit_conditions],
            "semi",
        )


@dataclass(frozen=True)
class KeyFilter:
    key: str
    lowest: int | Decimal | None
    highest: int | Decimal | None
    bloom: BloomFilter | None
    # False if the target ids were found to cover nearly the whole source table.
    is_selective: bool

    @classmethod
    def of(
        cls, target_df: DataFrame, key: str, among: DataFrame | None = None
    ) -> "KeyFilter":
        """Build a filter from the non-null `key` values of `target_df`, which should rarely repeat.

        `among` is the source table they were selected from. It is only counted if the id range is
        sparse.
        """
        ids = target_df.select(key)
        min_id, max_id, count = ids.agg(F.min(key), F.max(key), F.count(key)).first()
        is_sparse = count > 0 and max_id - min_id >= TOLERANCE * count
        is_selective = (
            not is_sparse or among is None or among.count() > TOLERANCE * count
        )
        layout = None
        if is_selective and is_sparse:
            layout = Layout.best_for(ids, count, span=int(max_id - min_id) + 1)
        return cls(
            key, min_id, max_id, layout and BloomFilter.of(ids, layout), is_selective
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` that may match a target id, without shuffling or deduplicating."""
        in_range_df = rows.where(F.col(self.key).between(self.lowest, self.highest))
        return (
            in_range_df
            if self.bloom is None
            else self.bloom.apply(in_range_df, self.key)
        )


def prefilter_by_batch_keys(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter `rows` to the keys in a small `batch`, with few false positives even for late data."""
    return KeyFilter.of(batch.select(key).distinct(), key).apply(rows)


def _key_bucket(key: Column, bucket_size: int) -> Column:
    return key if bucket_size == 1 else F.call_function("div", key, F.lit(bucket_size))
