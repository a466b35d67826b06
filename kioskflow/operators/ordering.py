"""Row numbers and running totals for groups that are too large for one task.

A window function sorts each window partition in a single task. Here rows are first
range-partitioned by the sort order, so that a large group spans many similarly sized partitions.
The window runs within each partition, and the group's offset from preceding partitions is added.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kioskflow.functions.numbers import coalesce_zero
from kioskflow.operators.joins import lookup
from kioskflow.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    value: Column,
    groups: Mapping[str, Sequence[str]],
    *,
    split: bool = True,
) -> DataFrame:
    """Add cumulative sums of `value` sorted by `order`, including the current row.

    `groups` maps each output column name to its grouping keys. These must be a prefix of `order`,
    and `order` must have no ties. If all groups are known to be small, pass `split=False` to skip
    the range-partitioning shuffle.
    """

    def running_sum(group_keys: Sequence[str], *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns, *group_keys).orderBy(
            *order[len(group_keys) :]
        )
        return F.sum(coalesce_zero(value)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    if not split:
        return df.withColumns(
            {name: running_sum(group_keys) for name, group_keys in groups.items()}
        )

    partitioned_df = _range_partition(df, order)
    result = partitioned_df.withColumns(
        {name: running_sum(group_keys, "_slice") for name, group_keys in groups.items()}
    )
    for name, group_keys in groups.items():
        offsets = _compute_partition_offsets(
            partitioned_df, group_keys, F.sum, {"_carried": value}
        )
        result = (
            lookup(result, offsets, ["_slice", *group_keys], match_nulls=True)
            .withColumn(name, F.col(name) + coalesce_zero("_carried"))
            .drop("_carried")
        )
    return result.drop("_slice")


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add 1-based row numbers sorted by `order`, with `groups` as in `with_running_totals`."""
    return with_running_totals(df, order, F.lit(1), groups)


def with_running_maxima(
    df: DataFrame, group_keys: Sequence[str], order_column: str, columns: Sequence[str]
) -> DataFrame:
    """Replace `columns` with their running maxima per group. `order_column` must have no ties."""
    partitioned_df = _range_partition(df, [*group_keys, order_column])
    window = Window.partitionBy("_slice", *group_keys).orderBy(order_column)
    local_maxima = partitioned_df.withColumns(
        {name: F.max(name).over(window) for name in columns}
    )
    offset_columns = {f"_carried_{name}": F.col(name) for name in columns}
    offsets = _compute_partition_offsets(
        partitioned_df, group_keys, F.max, offset_columns
    )
    return (
        lookup(local_maxima, offsets, ["_slice", *group_keys], match_nulls=True)
        .withColumns({name: F.greatest(name, f"_carried_{name}") for name in columns})
        .drop("_slice", *offset_columns)
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both downstream branches the same ones.
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame,
    group_keys: Sequence[str],
    agg_func: Callable,
    values: Mapping[str, Column],
) -> DataFrame:
    """For each partition and group, aggregate the group's `values` over all preceding partitions.

    Only the first group in a partition can have started in an earlier one. The result therefore
    has at most one row per shuffle partition, regardless of data size, and is safe to broadcast.
    """
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.broadcast(
        partitioned_df.groupBy("_slice", *group_keys)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .withColumns({name: agg_func(name).over(preceding_window) for name in values})
        .dropna(how="all", subset=list(values))
    )
