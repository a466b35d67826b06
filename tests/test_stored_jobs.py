"""Test that jobs with persisted tables support resuming, reruns and partial reprocessing."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from kioskflow.operators.dispatch.backfill import backfill_months, open_monthly_table
from kioskflow.operators.quality.ledger_load import ValidatedLedger
from kioskflow.operators.retail import order_book
from kioskflow.operators.retail.delivery_table import open_delivery_table, merge_ledger
from kioskflow.operators.retail.releases import ReleaseStore
from kioskflow.plans import (
    audits,
    forecast,
    planning,
    planning_sql,
    sales,
    sales_sql,
    warehouse,
    workload,
    workload_sql,
)
from kioskflow.plans.defaults import (
    BOOKING_CUTOFFS,
    PERIOD_MONTHS,
    PREVIOUS_RUN_DATE,
    RUN_DATE,
)
from kioskflow.sources.tables import Tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    create_df,
    collect_tuples,
    run_sql,
    stop_at_commit,
    create_tables,
)


def test_region_refresh_overwrites_only_target_partition_even_if_empty(
    spark, messy_dir, tmp_path
):
    store = str(tmp_path)
    forecast_table = order_book.open_forecast_table(spark, store)
    order_book.store_forecast(
        forecast_table, Tables.from_parquet(spark, messy_dir), RUN_DATE
    )
    other_dirs = [
        path
        for path in forecast_table.live_folders()
        if Path(path).name != "region_id=2"
    ]
    other_rows = collect_tuples(forecast_table.read().where("region_id <> 2"))
    assert len(other_dirs) == len(forecast_table.live_folders()) - 1

    refreshed_df = forecast.forecast_region_refresh(
        spark, messy_dir, region_id=2, shift=60, store=store
    )

    assert_same_rows(refreshed_df, other_rows)
    assert forecast_table.live_folders() == other_dirs


def test_order_book_merge_is_idempotent_per_run_date(spark, messy_dir, tmp_path):
    for run_date in (PREVIOUS_RUN_DATE, RUN_DATE, RUN_DATE, PREVIOUS_RUN_DATE):
        order_book_df = planning.order_book_merge(
            spark, messy_dir, run_dates=[run_date], store=str(tmp_path)
        )
    assert_same_rows(order_book_df, run_sql(messy_dir, planning_sql.ORDER_BOOK_MERGE))


def test_closed_order_reopens_only_for_positive_quantity(spark):
    closed_rows = [
        (1, outlet_id, 1, 4, 0, "closed", PREVIOUS_RUN_DATE) for outlet_id in (1, 2)
    ]
    order_book_df = create_df(spark, order_book.ORDER_BOOK_SCHEMA, closed_rows)
    orders_df = create_df(
        spark, order_book.ORDER_BOOK_SCHEMA, [(1, 1, 1, None, -1), (1, 2, 1, None, 6)]
    )

    revised_df = order_book.revise_order_book(order_book_df, orders_df, RUN_DATE)

    assert_same_rows(revised_df, [closed_rows[0], (1, 2, 1, 0, 6, "opened", RUN_DATE)])


def test_late_bookings_merge_resumes_after_interruption(spark, messy_dir, tmp_path):
    store = str(tmp_path)
    first_run_df = sales.late_bookings_merge(
        spark, messy_dir, cutoffs=BOOKING_CUTOFFS[:1], closed_only=True, store=store
    )
    assert collect_tuples(first_run_df.select("last_batch").distinct()) == [(0,)]
    with stop_at_commit(2), pytest.raises(InterruptedError):
        sales.late_bookings_merge(spark, messy_dir, store=store)

    expected = run_sql(messy_dir, sales_sql.COMPLETE_DELIVERIES)
    for _ in range(2):
        assert_same_rows(
            sales.late_bookings_merge(spark, messy_dir, store=store), expected
        )


def make_booking(booking_date, received, sold, outlet_id=1):
    return (1, outlet_id, 1, 1, "2024-10-01", received, -sold, 50, 1, booking_date)


def test_merge_ledger_reprocesses_batches_when_ledger_or_cutoffs_change(
    spark, tmp_path
):
    table = open_delivery_table(spark, str(tmp_path))
    november = date(2024, 11, 1)
    december = date(2024, 12, 1)
    february = date(2025, 2, 1)
    ledger = [make_booking("2024-10-01", 10, 0), make_booking("2025-02-10", 0, 4)]
    for new_bookings, cutoffs, expected_batches, expected_row in [
        ([], [november, december], [0, 1, 2], (4, 4, 2, 2)),
        ([], [november, december], [], (4, 4, 2, 2)),
        ([], [november, december, february], [2, 3], (4, 4, 2, 3)),
        (
            [make_booking("2025-03-01", 0, 6)],
            [november, december, february],
            [3],
            (10, 12, 3, 3),
        ),
        (
            [make_booking("2024-11-05", 0, -1)],
            [november, december, february],
            [1, 2, 3],
            (9, 9, 4, 3),
        ),
        ([], [date(2024, 11, 20)], [0, 1], (9, 9, 4, 1)),
    ]:
        ledger += new_bookings
        assert (
            merge_ledger(table, create_df(spark, "retail_ledger", ledger), cutoffs)
            == expected_batches
        )
        assert collect_tuples(
            table.read(), "sold", "demand", "bookings", "last_batch"
        ) == [expected_row]


def test_late_booking_rewrites_only_affected_delivery(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    store = str(tmp_path / "store")
    append_parquet_file(
        input_dir,
        "retail_ledger",
        [make_booking("2024-10-01", 10, 4, outlet_id) for outlet_id in range(50)],
    )
    sales.late_bookings_merge(spark, str(input_dir), store=store)
    append_parquet_file(input_dir, "retail_ledger", [make_booking("2025-03-01", 0, 6)])

    merged_df = sales.late_bookings_merge(spark, str(input_dir), store=store)

    assert_same_rows(merged_df.groupBy("sold").count(), [(4, 49), (10, 1)])
    assert [layer.rows for layer in open_delivery_table(spark, store).layers()] == [
        50,
        0,
        0,
        1,
    ]


def test_stored_sketches_serve_queries_without_inputs_and_rebuild_by_day(
    spark, messy_dir, empty_dir, tmp_path
):
    def collect_daily_counts(data_dir, **options):
        job = warehouse.approx_dispatch_distincts
        return collect_tuples(
            job(spark, data_dir, days=1, store=str(tmp_path), **options)
        )

    initial_rows = collect_daily_counts(messy_dir)
    day = date(2024, 3, 1)
    other_rows = [row for row in initial_rows if row[1] != day]
    assert len(other_rows) < len(initial_rows)
    assert_same_rows(collect_daily_counts(str(tmp_path / "nowhere")), initial_rows)
    assert_same_rows(collect_daily_counts(empty_dir, redo=[day]), other_rows)
    assert_same_rows(collect_daily_counts(messy_dir, redo=[day]), initial_rows)


def test_releases_persist_and_are_overwritten_per_run_date(spark, tmp_path):
    def make_tables(*ledger):
        return create_tables(
            spark, families=[(1, "Mag")], outlets=[(1, "A")], retail_ledger=ledger
        )

    writer, reader = (
        ReleaseStore(session, str(tmp_path)) for session in (spark, spark.newSession())
    )
    tables = make_tables(
        make_booking("2024-10-01", 10, 4), make_booking("2024-12-20", 0, 3)
    )
    writer.release(tables, [PREVIOUS_RUN_DATE])
    with stop_at_commit(1), pytest.raises(InterruptedError):
        writer.release(tables, [RUN_DATE])
    assert collect_tuples(reader.read(), "run_date", "sold") == [(PREVIOUS_RUN_DATE, 4)]

    writer.release(tables, [RUN_DATE])
    writer.release(make_tables(), [PREVIOUS_RUN_DATE])

    assert collect_tuples(reader.read(), "run_date", "sold") == [(RUN_DATE, 7)]
    assert collect_tuples(reader.read(PREVIOUS_RUN_DATE)) == []
    assert reader.run_dates() == [PREVIOUS_RUN_DATE, RUN_DATE]


def test_stored_cube_serves_other_thresholds_without_inputs_until_refreshed(
    spark, messy_dir, empty_dir, tmp_path
):
    job = partial(workload.workload_cube_store, spark, store=str(tmp_path))
    job(messy_dir)

    summary_df = job(
        "nowhere",
        refresh=False,
        leaflet_limits=[50],
        run_limits=[1000],
        levels=["summary"],
    )

    expected = run_sql(messy_dir, workload_sql.DISPATCH_WORKLOAD)
    assert_same_rows(
        summary_df.fillna(0, "sort_type").select(*expected.schema.names), expected
    )
    assert job(empty_dir).count() == 0


def test_backfill_resumes_and_reprocesses_individual_months(
    spark, messy_dir, empty_dir, tmp_path
):
    table = open_monthly_table(spark, str(tmp_path))
    tables = Tables.from_parquet(spark, messy_dir)
    expected = collect_tuples(run_sql(messy_dir, workload_sql.MONTHLY_WORKLOAD))
    with stop_at_commit(2), pytest.raises(InterruptedError):
        backfill_months(table, tables, PERIOD_MONTHS, RUN_DATE, months_per_pass=5)

    assert backfill_months(table, tables, PERIOD_MONTHS, RUN_DATE) == list(
        PERIOD_MONTHS[5:]
    )
    assert_same_rows(table.read(), expected)

    march = date(2024, 3, 1)
    reprocessed_df = workload.monthly_workload_backfill(
        spark, empty_dir, redo=[march], store=table.path
    )
    assert_same_rows(reprocessed_df, [row for row in expected if row[0] != march])
    assert backfill_months(table, tables, PERIOD_MONTHS, RUN_DATE) == []


def test_ledger_load_preserves_all_bookings_and_overwrites_on_rerun(
    spark, messy_dir, empty_dir, tmp_path
):
    ledger = ValidatedLedger(spark, str(tmp_path))
    audits.ledger_validated_load(spark, messy_dir, store=str(tmp_path))
    accepted_df = ledger.accepted()
    quarantined_df = ledger.quarantined()
    combined_df = accepted_df.drop("supply_month").union(quarantined_df.drop("verdict"))
    assert_same_rows(combined_df, Tables.from_parquet(spark, messy_dir).retail_ledger)
    assert "2024-03-01" in ledger.table.partitions()

    assert (
        audits.ledger_validated_load(spark, empty_dir, store=str(tmp_path)).count() == 0
    )
