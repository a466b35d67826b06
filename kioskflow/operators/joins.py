"""Skew-aware joins that stay parallel when one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null
from kioskflow.operators.hot_keys import (
    SALT_COLUMN,
    get_salt_count,
    get_shuffle_partitions,
    explode_salts,
    with_salt,
)
from kioskflow.sources.schemas import WIDE_ID
from kioskflow.sources.workspace import get_materialized_bytes, tabulate

BROADCAST_BYTES = 10 * 2**20
FAN_OUT_SALTS = 512
KEY_HASH_COLUMN = "_key_hash"


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join `other` to `rows` on identically named keys, using a left, inner, semi or anti join.

    No broadcast is forced. Adaptive query execution (AQE) broadcasts a side that is small at
    runtime, and otherwise shuffles both and splits skewed partitions. It can only split them if
    each side has its own shuffle that no adjacent operator relies on, which is not true of the
    common join with an aggregate on the same key. Null-safe equality shuffles on expressions that
    no aggregate shares, so it is used even when `match_nulls` is false.

    However, AQE detects skew by compressed size and misses large numbers of identical rows. When
    joining raw rows to a large table, pass their source table as `hot_in` to salt the ids that are
    hot in it. Salting only affects partitioning, never the result.

    19-digit ids are slow to compare. Their hash is prepended to the join keys, so the join's sorts
    only compare the ids themselves when the hashes are equal.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not match_nulls:
        other = other.where(all_not_null(*keys))
        if how in ("inner", "semi"):
            rows = rows.where(all_not_null(*keys))
    salt_count = None if hot_in is None else get_salt_count(hot_in, keys)
    if salt_count is not None:
        rows, other = with_salt(rows, salt_count), explode_salts(other, salt_count)
        keys.append(SALT_COLUMN)
    if wide_keys := [
        key for key in keys if _is_wide_key(rows, key) and _is_wide_key(other, key)
    ]:
        rows, other = (
            df.withColumn(KEY_HASH_COLUMN, F.hash(*wide_keys)) for df in (rows, other)
        )
        keys.insert(0, KEY_HASH_COLUMN)
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{key_aliases[key]}`" for key in keys)
    )
    joined = rows.join(other.withColumnsRenamed(key_aliases), condition, how)
    return joined.drop(SALT_COLUMN, KEY_HASH_COLUMN, *key_aliases.values())


def _is_wide_key(rows: DataFrame, key: str) -> bool:
    return any(field.name == key and field.dataType == WIDE_ID for field in rows.schema)


def broadcast_lookup(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, hot_in: DataFrame
) -> DataFrame:
    """Run a `lookup`, broadcasting `other` if it fits in `BROADCAST_BYTES` to avoid a shuffle."""
    other = tabulate(other)
    if get_materialized_bytes(other) <= BROADCAST_BYTES:
        return lookup(rows, F.broadcast(other), keys, how)
    return lookup(rows, other, keys, how, hot_in=hot_in)


def join_many_to_many(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_in: DataFrame | None,
) -> DataFrame:
    """Run a left or inner `lookup` that also handles hot keys in `other`.

    A plain `lookup` produces all matches of a row in one task. For keys that are hot in `other`,
    the join sides are therefore swapped: `other` is salted and the matching `rows` are replicated.
    """
    salt_count = get_salt_count(other, keys)
    if salt_count is None:
        return lookup(rows, other, keys, how, hot_in=hot_in)
    is_hot = salt_count > 1
    hot_rows = rows.where(is_hot)
    hot_other = other.where(is_hot)
    non_hot_joined = lookup(
        rows.where(~is_hot), other.where(~is_hot), keys, how, hot_in=hot_in
    )
    joined = non_hot_joined.unionByName(
        lookup(hot_other, hot_rows, keys, "inner", hot_in=other)
    )
    if how == "inner":
        return joined
    unmatched = lookup(
        hot_rows, hot_other.select(*keys).distinct(), keys, "anti", hot_in=hot_in
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def fan_out_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *,
    keep_salt: bool = False,
) -> DataFrame:
    """Inner join on low-cardinality keys with high fan-out, such as a region's outlets and titles.

    Spark detects skew from a join's input size, so one task would produce a large region's entire
    output. To avoid this, `rows` is first spread across all shuffle partitions using `salt_by`. The
    smaller side, `other`, is broadcast if it fits in `BROADCAST_BYTES`. Otherwise each key is
    salted and `other` is replicated once per salt.

    With `keep_salt`, a subsequent window over `SALT_COLUMN`, `keys` and `salt_by` needs no shuffle.
    """
    num_partitions = get_shuffle_partitions(rows)
    salt_hash = F.xxhash64(*keys, salt_by)
    other = tabulate(other)
    if get_materialized_bytes(other) <= BROADCAST_BYTES:
        # Spark would remove a shuffle on plain columns as redundant after the upstream aggregate.
        salted_rows = rows.withColumn(SALT_COLUMN, salt_hash).repartition(
            num_partitions, SALT_COLUMN
        )
        joined = salted_rows.join(F.broadcast(other), list(keys))
    else:
        salted_keys = [*keys, SALT_COLUMN]
        salted_rows = rows.withColumn(
            SALT_COLUMN, F.pmod(salt_hash, F.lit(FAN_OUT_SALTS)).cast("int")
        )
        replicated_other = explode_salts(other, F.lit(FAN_OUT_SALTS)).repartition(
            num_partitions, *salted_keys
        )
        joined = salted_rows.repartition(num_partitions, *salted_keys).join(
            replicated_other.hint("merge"), salted_keys
        )
    return joined if keep_salt else joined.drop(SALT_COLUMN)
