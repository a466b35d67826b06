"""Grouping and joining on skewed keys, where one key may hold a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskflow.sources.workspace import discard, tabulate

SALT = "_salt"
NUM_SALTS = 4096
TILE_COLUMNS = ("tile_low", "tile_high")


class SaltedTable:
    """A table materialised once with a salt column, so that per-key values can be joined back.

    Joining on key and salt spreads a hot key over up to `NUM_SALTS` tasks. A key's values are
    replicated only to the salts present in its rows, so rare keys add no overhead. Even identical
    rows are salted independently, and the salt is persisted, so it is stable across task retries.
    """

    def __init__(self, rows: DataFrame) -> None:
        salt = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(NUM_SALTS))
        self._salted = tabulate(rows.withColumn(SALT, salt))
        self.rows = self._salted.drop(SALT)

    def with_totals(
        self, keys: Sequence[str], *aggregates: Column, having: Column | None = None
    ) -> DataFrame:
        """Add group aggregates to each row, keeping only the groups that satisfy `having`."""
        groups_df = self._groups(keys, *aggregates)
        return self._join(
            groups_df if having is None else groups_df.where(having), keys, "inner"
        )

    def with_lookup(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left join with `lookup_df`, which must have at most one row per key."""
        return self._join(lookup_df.join(self._groups(keys), list(keys)), keys, "left")

    def discard(self) -> None:
        """Delete the stored rows. Call this only after all derived results are materialised."""
        discard(self._salted)

    def _groups(self, keys: Sequence[str], *aggregates: Column) -> DataFrame:
        return self._salted.groupBy(*keys).agg(
            F.collect_set(SALT).alias(SALT), *aggregates
        )

    def _join(self, groups_df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        replicated_df = groups_df.withColumn(SALT, F.explode(SALT))
        return self._salted.join(replicated_df, [*keys, SALT], how).drop(SALT)


def assign_tiles(
    rows: DataFrame, keys: Sequence[str], id_column: str, rows_per_slice: int
) -> DataFrame:
    """Partition each group into bounded-size tiles so that every pair of its rows shares a tile.

    Each group is hashed on `id_column` into slices of about `rows_per_slice` rows. Every pair of
    slices, including a slice with itself, forms a tile. Adds `slice` and the two `TILE_COLUMNS`.
    Groups that fit in one slice are not replicated.
    """
    required_slices = F.ceil(F.count("*") / rows_per_slice).cast("int").alias("slices")
    large_groups_df = tabulate(
        rows.groupBy(*keys).agg(required_slices).where("slices > 1")
    )
    num_slices = F.coalesce("slices", F.lit(1))
    low, high = TILE_COLUMNS
    return (
        rows.join(large_groups_df, list(keys), "left")
        .withColumn("slice", F.pmod(F.hash(id_column), num_slices))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .withColumns(
            {low: F.least("slice", "partner"), high: F.greatest("slice", "partner")}
        )
        .drop("slices", "partner")
    )
