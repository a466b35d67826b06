from pyspark.sql import Window
from pyspark.sql import functions as F

from kioskflow.operators.hot_keys import has_hot_group
from kioskflow.operators.ordering import with_row_numbers, with_running_totals
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings


def create_skewed_df(spark):
    """Create a DataFrame with half of its rows in one group and some null keys among the rest."""
    return spark.range(0, 3000, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, 3, nullif(id % 7, 0)) AS outer_key",
        "nullif(id % 3, 1) AS inner_key",
        "nullif(hash(id) % 10, 2) AS amount",
    )


def test_nested_row_numbers_match_window_functions(spark):
    df = create_skewed_df(spark)
    order_by = ["outer_key", "inner_key", F.desc_nulls_last("amount"), "id"]
    groups = {"in_all": [], "in_outer": order_by[:1], "in_inner": order_by[:2]}
    expected_cols = {
        name: F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        for name, partition_keys in groups.items()
    }

    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            with_row_numbers(df, order_by, groups), df.withColumns(expected_cols)
        )


def test_running_totals_accumulate_across_partitions(spark):
    df = create_skewed_df(spark)
    running_window = Window.partitionBy("outer_key").orderBy("id")
    expected = df.withColumn(
        "total", F.sum(F.coalesce("amount", F.lit(0))).over(running_window)
    )

    with settings(spark, LARGE_DATA_CONF):
        result = with_running_totals(
            df, ["outer_key", "id"], F.col("amount"), {"total": ["outer_key"]}
        )
        assert_same_rows(result, expected)


def test_hot_group_detection_uses_full_composite_key(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS outlet", "id % 1000 AS title"
    )
    assert has_hot_group(df, ["outlet"])
    assert not has_hot_group(df, ["outlet", "title"])
