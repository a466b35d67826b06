"""Splitting a side table into size-bounded blocks to broadcast against all documents in turn."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_broadcast_blocks(
    side_df: DataFrame, row_bytes: Column, block_bytes: int
) -> list[DataFrame]:
    """Hash-partition the distinct rows of `side_df` into blocks small enough to broadcast.

    Each block is verified to hold at most `block_bytes`, excluding its largest row. A small table
    yields a single block.
    """
    num_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64(*side_df.columns), F.lit(num_blocks))
        sizes_df = side_df.groupBy(block_id).agg(
            (F.sum(row_bytes) - F.max(row_bytes)).alias("size")
        )
        max_size = sizes_df.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return [side_df.where(block_id == i) for i in range(num_blocks)]
        num_blocks = math.ceil(num_blocks * max_size / block_bytes)
