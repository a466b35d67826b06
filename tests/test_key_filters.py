import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kioskflow.operators import key_filters
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.key_filters import KeyFilter
from kioskflow.periods import Period
from kioskflow.plans import dispatch, workload
from kioskflow.sources.schemas import SCHEMAS
from kioskflow.sources.tables import Tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    get_query_plan,
    settings,
    create_tables,
)
from tests.test_query_plans import (
    LONG_METADATA_CONF,
    FULL_LINES_READ_SCHEMA,
    get_downstream_operators,
)

JUNE = Period(datetime(2024, 6, 1), datetime(2024, 7, 1))


def ids(spark, *values, kind="bigint"):
    return create_df(spark, f"id {kind}", zip(values))


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    all_ids_df = spark.range(1_000_000).select(F.xxhash64("id").alias("id"))
    is_member = F.col("id") % 100 == 0
    filtered_df = KeyFilter.of(all_ids_df.where(is_member), "id").apply(all_ids_df)
    true_positives, false_positives = filtered_df.agg(
        F.count_if(is_member), F.count_if(~is_member)
    ).first()
    assert (
        true_positives == all_ids_df.where(is_member).count() and false_positives < 200
    )


def test_handles_null_duplicate_and_boundary_ids(spark):
    member_ids = [-(2**63), 7, 7, 2**63 - 1]
    filtered_df = KeyFilter.of(ids(spark, None, *member_ids), "id").apply(
        ids(spark, None, 8, *member_ids)
    )
    assert_same_rows(filtered_df, list(zip(member_ids)))
    for no_keys_df in (ids(spark), ids(spark, None)):
        assert KeyFilter.of(no_keys_df, "id").apply(ids(spark, None, 1)).count() == 0


def test_ids_match_across_types(spark):
    decimal_df = ids(spark, 5, 900, 10**19 - 1, kind="decimal(19,0)")
    bigint_df = ids(spark, 5, 6, 900)
    assert_same_rows(KeyFilter.of(decimal_df, "id").apply(bigint_df), [(5,), (900,)])
    assert_same_rows(
        KeyFilter.of(bigint_df, "id").apply(decimal_df),
        [(Decimal(5),), (Decimal(900),)],
    )
    assert KeyFilter.of(decimal_df, "id").apply(decimal_df).count() == 3


def test_skips_bloom_filter_when_few_rows_would_be_pruned(spark):
    sparse_ids_df = spark.range(0, 10_000, 10)
    assert KeyFilter.of(spark.range(100, 200), "id").bloom is None
    assert (
        KeyFilter.of(sparse_ids_df.where("id > 500"), "id", among=sparse_ids_df).bloom
        is None
    )
    assert (
        KeyFilter.of(sparse_ids_df.where("id > 5000"), "id", among=sparse_ids_df).bloom
        is not None
    )


def test_over_capacity_filter_buckets_consecutive_ids(spark, monkeypatch):
    monkeypatch.setattr(key_filters, "MAX_BLOCKS", 20)
    all_ids_df = spark.range(-500_000, 500_000)
    is_member = F.col("id").between(-20_000, 30_000) | F.col("id").isin(
        -499_000, 499_000
    )

    key_filter = KeyFilter.of(all_ids_df.where(is_member), "id")

    assert (
        key_filter.bloom.blocks.count() <= 20
        and key_filter.bloom.layout.run_length == 256
    )
    true_positives, total_positives = (
        key_filter.apply(all_ids_df).agg(F.count_if(is_member), F.count("*")).first()
    )
    assert true_positives == 50_003 and total_positives < 1.05 * true_positives


@pytest.mark.parametrize(
    ("excess", "bits", "leak"), [(2, 8, 0.01), (4, 4, 0.06), (20, 1, 0.57)]
)
def test_over_capacity_filter_sets_fewer_bits_per_sparse_id(
    spark, monkeypatch, excess, bits, leak
):
    monkeypatch.setattr(key_filters, "MAX_BLOCKS", 100)
    member_count = excess * 100 * key_filters.IDS_PER_BLOCK
    is_member = (F.col("id") < member_count).alias("is_wanted")
    all_ids_df = spark.range(member_count + 100_000).select(
        is_member, F.xxhash64("id").alias("id")
    )

    key_filter = KeyFilter.of(all_ids_df.where("is_wanted"), "id")

    assert (
        key_filter.bloom.blocks.count() == 100 and key_filter.bloom.layout.bits == bits
    )
    true_positives, total_positives = (
        key_filter.apply(all_ids_df).agg(F.count_if("is_wanted"), F.count("*")).first()
    )
    assert (
        true_positives == member_count
        and total_positives - true_positives < leak * 100_000
    )


def test_skips_bloom_filter_when_it_would_be_saturated(spark, monkeypatch):
    monkeypatch.setattr(key_filters, "MAX_BLOCKS", 2)
    assert KeyFilter.of(spark.range(0, 1_000_000, 10), "id").bloom is None


@pytest.fixture(scope="module")
def shuffled_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Return a sample data directory with shipment and sack ids hashed to decorrelate them from dates."""
    output_dir = tmp_path_factory.mktemp("shuffled")
    tables = Tables.from_parquet(spark, sample_dir)
    for name in SCHEMAS:
        df = getattr(tables, name)
        output_path = output_dir / f"{name}.parquet"
        if keys := {"shipment_id", "sack_id"} & set(df.columns):
            hashed_cols = {
                key: F.when(F.col(key).isNotNull(), F.xxhash64(key)) for key in keys
            }
            df.withColumns(hashed_cols).write.parquet(str(output_path))
        else:
            output_path.symlink_to(f"{sample_dir}/{name}.parquet")
    return str(output_dir)


def test_prunes_lines_outside_period_even_with_hashed_ids(spark, shuffled_dir):
    june_dispatch = Dispatch(Tables.from_parquet(spark, shuffled_dir), JUNE)
    june_line_count = june_dispatch.tables.sack_lines.join(
        june_dispatch.sent, "shipment_id"
    ).count()
    assert june_line_count < june_dispatch.tables.sack_lines.count() / 8
    assert june_line_count <= june_dispatch.sack_lines.count() < 1.02 * june_line_count
    assert (
        june_line_count
        <= june_dispatch._of_sent_sacks(june_dispatch.tables.sack_lines).count()
        < 1.05 * june_line_count
    )


@pytest.mark.parametrize(
    "job", [dispatch.dispatch_line_facts, workload.workload_summed_checks]
)
def test_filter_runs_before_any_shuffle_and_preserves_results(
    spark, monkeypatch, shuffled_dir, job
):
    with settings(spark, LARGE_DATA_CONF | LONG_METADATA_CONF):
        filtered_df = job(spark, shuffled_dir, period=JUNE)
        plan = get_query_plan(filtered_df.select("*"))
    for read_schema in (FULL_LINES_READ_SCHEMA, "struct<sack_id:bigint>"):
        first_op = next(
            op
            for op in get_downstream_operators(plan, read_schema)
            if re.search("Join|Exchange", op)
        )
        assert first_op.startswith("BroadcastHashJoin") and "_word_0" in first_op

    monkeypatch.setattr(KeyFilter, "apply", lambda _, df: df)
    assert_same_rows(filtered_df, job(spark, shuffled_dir, period=JUNE))


def test_over_capacity_filter_prunes_most_lines_without_false_negatives(
    spark, monkeypatch, shuffled_dir
):
    tables = Tables.from_parquet(spark, shuffled_dir)
    baseline = Dispatch(tables, JUNE)
    over_capacity = Dispatch(tables, JUNE)
    expected_df = baseline.line_shares()
    monkeypatch.setattr(key_filters, "MAX_BLOCKS", baseline.sent.count() // 80)
    assert over_capacity.sack_lines.count() < tables.sack_lines.count() / 4
    assert_same_rows(over_capacity.line_shares(), expected_df)


def test_sack_share_counts_all_lines_when_sack_spans_two_months(spark):
    shipments = [(1, *[None] * 6, "2024-06-03"), (500, *[None] * 6, "2024-06-04")]
    shipments += [
        (shipment_id, *[None] * 6, "2024-03-01") for shipment_id in range(2, 9)
    ]
    lines = [
        (10, 1, 1, 1),
        (10, 5, 1, 1),
        (10, None, 1, 1),
        (10, 900, 1, 1),
        (70, 500, 1, 1),
    ]
    june_dispatch = Dispatch(
        create_tables(spark, shipments=shipments, sack_lines=lines), JUNE
    )
    assert_same_rows(
        june_dispatch.line_shares().select("sack_id", "sack_share"),
        [(10, 0.25), (70, 1.0)],
    )
