"""Hot key detection and salting for skewed joins.

Skew estimates only affect how work is partitioned. Every row is processed even if they are wrong.
"""

import math
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"

# In a pre-aggregated table, the number of source rows that each row represents.
ROW_COUNT_COLUMN = "_rows"

# An id is hot if it has at least `HOT_ID_ROWS` rows and accounts for either a quarter of an average
# shuffle partition or 1 / `MIN_PARTS` of its table. The number of hot ids per column is therefore
# bounded by the number of parts, regardless of table size, and all of them are salted.
PARTS_PER_PARTITION = 4
MIN_PARTS = 10_000
HOT_ID_ROWS = 50_000
HOT_ID_SAMPLE = 0.001

# Salt count for ids with a skew factor up to this value. Hotter ids get one per shuffle partition.
FEW_SALTS = 64

# Target number of rows per task when repartitioning before an aggregation.
ROWS_PER_TASK = 400_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_salt_count(table: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each row's salt count, which is 1 unless all its ids in `keys` are hot in `table`.

    Return None if no row can need salting.
    """
    hot_ids = {
        column: ids for column, ids in _detect_hot_ids(table).items() if column in keys
    }
    if not hot_ids or not all(hot_ids.values()):
        return None
    max_salts = get_shuffle_partitions(table)
    salt_counts = (
        F.when(
            F.isnull(column)
            | F.col(column).isin(_filter_ids_above_skew(FEW_SALTS, ids)),
            max_salts,
        )
        .when(F.col(column).isin(_filter_ids_above_skew(0, ids)), FEW_SALTS)
        .otherwise(1)
        for column, ids in hot_ids.items()
    )
    return F.least(F.lit(max_salts), *salt_counts)


def has_hot_group(table: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group of `keys` is estimated to have at least `HOT_ID_ROWS` rows."""
    return not _find_hot_groups(_sampled(table), keys).isEmpty()


def repartition_bounded(
    rows: DataFrame,
    keys: Sequence[str],
    secondary_keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Repartition by `keys` to about `ROWS_PER_TASK` per task, for high-cardinality aggregations.

    Spark partially aggregates each input partition before shuffling. With nearly as many groups as
    rows this saves nothing, and the task holds its whole partition in a hash table. After this
    repartition, aggregations and windows whose keys include `keys` need no further shuffle.

    If a single value of `keys` exceeds the target size, rows are also partitioned by
    `secondary_keys` and source partition id, and Spark shuffles the partial aggregates again. Sizes
    are estimated from `rows` or, if that is expensive to compute, from the proxy table `like`.
    """
    group_sizes = (
        _sampled(rows if like is None else like)
        .groupBy(*keys)
        .agg(F.sum(ROW_COUNT_COLUMN).alias(ROW_COUNT_COLUMN))
    )
    total_rows, max_group_size = group_sizes.agg(
        F.sum(ROW_COUNT_COLUMN), F.max(ROW_COUNT_COLUMN)
    ).first()
    if total_rows is None or total_rows <= ROWS_PER_TASK:
        return rows
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    extra_keys = (
        [*secondary_keys, F.spark_partition_id()]
        if max_group_size > ROWS_PER_TASK
        else []
    )
    return rows.repartition(num_partitions, *keys, *extra_keys)


def with_salt(rows: DataFrame, salt_count: Column) -> DataFrame:
    """Assign each row a salt in the range [0, `salt_count`).

    The hash of the id columns spreads rows from the same partition, and the partition id spreads
    identical rows. Unlike a random salt, both are deterministic when a failed task is retried.
    """
    id_hash = F.hash(F.lit(0), *_id_columns(rows)).cast("long")
    return rows.withColumn(
        SALT_COLUMN, F.pmod(id_hash + F.spark_partition_id(), salt_count).cast("int")
    )


def explode_salts(rows: DataFrame, salt_count: Column) -> DataFrame:
    """Replicate each row once per salt in the range [0, `salt_count`)."""
    return rows.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1)))


def _id_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name.endswith("_id")]


def _filter_ids_above_skew(
    skew_threshold: float, ids: dict[int | None, float]
) -> list[int]:
    return [
        hot_id
        for hot_id, skew in ids.items()
        if hot_id is not None and skew > skew_threshold
    ]


def _sampled(table: DataFrame) -> DataFrame:
    """Sample `table`, setting `ROW_COUNT_COLUMN` to the number of rows each sampled row represents."""
    row_count = (
        F.col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in table.columns else F.lit(1)
    )
    sample_df = table.where(F.rand(0) < row_count * HOT_ID_SAMPLE)
    return sample_df.withColumn(
        ROW_COUNT_COLUMN, F.greatest(row_count, F.lit(1 / HOT_ID_SAMPLE))
    )


def _find_hot_groups(sample_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        sample_df.groupBy(*keys)
        .agg(F.sum(ROW_COUNT_COLUMN).alias(ROW_COUNT_COLUMN))
        .where(F.col(ROW_COUNT_COLUMN) >= HOT_ID_ROWS)
    )


@lru_cache(maxsize=16)
def _detect_hot_ids(table: DataFrame) -> dict[str, dict[int | None, float]]:
    """Map each id column to its hot values and their skew factors (row count / threshold).

    The result is cached so that joins can share it.
    """
    columns = _id_columns(table)
    num_parts = max(PARTS_PER_PARTITION * get_shuffle_partitions(table), MIN_PARTS)
    sample_df = _sampled(
        table.select(*columns, *({ROW_COUNT_COLUMN} & set(table.columns)))
    )
    candidates = _find_hot_groups(
        sample_df.unpivot(ROW_COUNT_COLUMN, columns, "column", "id"), ["column", "id"]
    )
    # At most `num_parts` ids per column can reach the threshold, so this limit misses none of them.
    top_candidates = candidates.orderBy(F.desc(ROW_COUNT_COLUMN)).take(
        num_parts * len(columns)
    )
    hot_ids = {name: {} for name in columns}
    if top_candidates:
        threshold = max(
            HOT_ID_ROWS, sample_df.agg(F.sum(ROW_COUNT_COLUMN)).first()[0] / num_parts
        )
        for column, value, row_count in top_candidates:
            if row_count >= threshold:
                hot_ids[column][value] = row_count / threshold
    return hot_ids
