import pytest
from pyspark.sql import functions as F

from kioskflow.operators import hot_keys
from kioskflow.operators.joins import (
    fan_out_join,
    join_many_to_many,
    lookup,
    broadcast_lookup,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_tuples,
    settings,
)

NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_max_partition_share(df):
    partition_sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("how", "match_nulls", "expected"),
    [
        ("left", False, [(0, "zero"), (1, None), (None, None)]),
        ("left", True, [(0, "zero"), (1, None), (None, "null")]),
        ("inner", False, [(0, "zero")]),
        ("inner", True, [(0, "zero"), (None, "null")]),
        ("semi", False, [(0,)]),
        ("anti", False, [(1,), (None,)]),
        ("anti", True, [(1,)]),
    ],
)
def test_null_keys_match_only_in_null_safe_lookup(spark, how, match_nulls, expected):
    df = create_df(spark, "key int", [(0,), (1,), (None,)])
    names_df = create_df(
        spark, "key int, name string", [(0, "zero"), (2, "two"), (None, "null")]
    )
    assert_same_rows(
        lookup(df, names_df, "key", how, match_nulls=match_nulls), expected
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    df = spark.range(0, 60_000, numPartitions=16).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )
    joined_df = lookup(df, df.groupBy("key").count(), "key").where("payload <> count")

    with settings(spark, LARGE_DATA_CONF):
        assert get_max_partition_share(joined_df) < 0.15


@pytest.mark.parametrize("hot_id", [7, None])
def test_identical_rows_are_salted_without_aqe(spark, hot_id):
    sack_id = F.when(F.col("id") % 2 == 0, hot_id).otherwise(F.col("id") % 500)
    df = spark.range(0, 400_000, numPartitions=32).select(sack_id.alias("sack_id"))

    with settings(spark, LARGE_DATA_CONF | NO_AQE_CONF):
        joined_df = lookup(df, df.groupBy("sack_id").count(), "sack_id", hot_in=df)
        joined_df = joined_df.where("coalesce(count, 1) > 0")
        assert joined_df.count() == 400_000
        assert get_max_partition_share(joined_df) < 0.15


def test_hot_key_from_single_input_partition_is_redistributed(spark):
    hot_key_df = spark.range(0, 200_000, numPartitions=1).select(
        F.lit(7).cast("long"), "id"
    )
    uniform_df = spark.range(0, 200_000, numPartitions=8).select(
        F.col("id") % 500, "id"
    )
    df = hot_key_df.union(uniform_df).toDF("sack_id", "item_id")

    with settings(spark, LARGE_DATA_CONF | NO_AQE_CONF):
        joined_df = lookup(
            df, df.groupBy("sack_id").count(), "sack_id", "inner", hot_in=df
        )
        assert get_max_partition_share(joined_df) < 0.15


def test_hot_keys_are_detected_independently_per_column(spark, everything_hot):
    sack_id = F.when(F.col("id") < 10, 0).otherwise(F.col("id")).alias("sack_id")
    df = spark.range(24_000).select(sack_id, (F.col("id") % 1200).alias("item_id"))

    def count_salted_keys(column):
        return (
            df.where(hot_keys.get_salt_count(df, [column]) > 1)
            .select(column)
            .distinct()
            .count()
        )

    assert (count_salted_keys("sack_id"), count_salted_keys("item_id")) == (1, 1200)


def test_hot_key_threshold_and_salt_count_depend_on_partition_size(
    spark, everything_hot, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MIN_PARTS", 1)
    sack_id = F.when(F.col("id") < 20_000, 0).when(F.col("id") < 20_200, 1)
    df = spark.range(40_000).select(
        sack_id.otherwise(F.col("id") % 400 + 2).alias("sack_id")
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        salt_count = hot_keys.get_salt_count(df, ["sack_id"])

    actual_df = df.select(F.least("sack_id", F.lit(2)), salt_count).distinct()
    assert_same_rows(actual_df, [(0, 100), (1, hot_keys.FEW_SALTS), (2, 1)])


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHash"), (0, "SortMerge")]
)
def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr("kioskflow.operators.joins.BROADCAST_BYTES", limit)
    left_df = spark.range(5).toDF("a_id")
    right_df = spark.range(3, 9).toDF("a_id")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = broadcast_lookup(left_df, right_df, ["a_id"], "inner", left_df)
        assert strategy in get_query_plan(joined_df)
        assert_same_rows(joined_df, [(3,), (4,)])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(spark, everything_hot, how, match_nulls):
    left_df = create_df(
        spark,
        "run int, a_id int",
        [(n % 2, n % 5 or None) for n in range(60)] + [(0, 9)],
    )
    right_df = create_df(
        spark, "run int, a_id int, n int", [(0, n % 4 or None, n) for n in range(9)]
    )
    unsalted_df, salted_df = (
        lookup(
            left_df,
            right_df,
            ["run", "a_id"],
            how,
            match_nulls=match_nulls,
            hot_in=hot_key_source,
        )
        for hot_key_source in (None, left_df)
    )
    assert "_salt" in get_query_plan(salted_df, "extended")
    assert_same_rows(salted_df, unsalted_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_swapping_join_sides_for_high_fan_out_keys_preserves_results(
    spark, everything_hot, how
):
    left_df = create_df(
        spark, "a_id int, b_id int", [(n % 5 or None, n % 3) for n in range(30)]
    )
    key_pairs = [(1, 1)] * 6 + [(2, 2)] * 6 + [(None, 1)] * 6 + [(3, 0), (3, 1)]
    right_df = create_df(
        spark,
        "a_id int, b_id int, n int",
        [(*pair, n) for n, pair in enumerate(key_pairs)],
    )
    keys = ["a_id", "b_id"]
    assert_same_rows(
        join_many_to_many(left_df, right_df, keys, how, hot_in=left_df),
        left_df.join(right_df, keys, how),
    )


def test_high_fan_out_row_is_joined_across_partitions(spark):
    left_df = spark.range(500).toDF("sack_id")
    sack_id = (
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 400).alias("sack_id")
    )
    right_df = spark.range(0, 400_000, numPartitions=32).select(
        sack_id, F.lit(1).alias("qty")
    )

    with settings(spark, LARGE_DATA_CONF | NO_AQE_CONF):
        assert (
            get_max_partition_share(
                join_many_to_many(left_df, right_df, ["sack_id"], "left", left_df)
            )
            < 0.15
        )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHash"), (0, "SortMerge")]
)
def test_fan_out_join_distributes_single_key_and_preserves_all_pairs(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr("kioskflow.operators.joins.BROADCAST_BYTES", limit)
    outlets_df = create_df(
        spark, "region int, outlet int", [(1, outlet or None) for outlet in range(400)]
    )
    titles_df = create_df(
        spark, "region int, title int", [(1, 1), (1, 2), (1, None), (2, 9)]
    )

    grid_df = fan_out_join(
        outlets_df.distinct(), titles_df, ["region"], salt_by="outlet"
    )

    expected = [
        (1, outlet or None, title) for outlet in range(400) for title in (1, 2, None)
    ]
    assert_same_rows(grid_df, expected)
    assert get_max_partition_share(grid_df) < 0.25
    assert strategy in get_query_plan(grid_df)
