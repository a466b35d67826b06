"""Backfill the table of monthly workload reports."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import SparkSession

from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.dispatch.workload import SEGMENT_KEYS, summarise_workload
from kioskflow.periods import PeriodSeries
from kioskflow.rules import DispatchRules
from kioskflow.sources.stored import StoredTable
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import ScratchScope

SCHEMA = """
    month_start date, sort_type int, product string, sort_mode string, manifests double,
    checked_qty bigint, shipments double, sacks double, pack_picks bigint, packs bigint,
    loose_picks bigint, loose_copies bigint, pack_equiv double, weight_kg double, sleeve_kg double,
    paper_pages double, items bigint
"""


def open_monthly_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, SCHEMA, partition_by="month_start")


def backfill_months(
    table: StoredTable,
    tables: Tables,
    months: Sequence[date],
    run_date: date,
    rules: DispatchRules = DispatchRules(),
    *,
    redo: Collection[date] = (),
    months_per_pass: int = 12,
) -> list[date]:
    """Write reports for months that are missing from the table or listed in `redo`, and return those months.

    Months are identified by their first day. Adjacent months share most of their receipts, so they
    are processed in batches. Each batch is committed atomically, so after an interruption the next
    call resumes with the remaining months. A month with no rows still counts as complete.
    """
    existing_partitions = table.partitions()
    pending = sorted(
        {month for month in months if str(month) not in existing_partitions} | set(redo)
    )
    if invalid_months := [month for month in pending if month.day != 1]:
        raise ValueError(
            f"Months must be given by their first day, not {invalid_months[0]}"
        )
    for offset in range(0, len(pending), months_per_pass):
        batch = pending[offset : offset + months_per_pass]
        series = PeriodSeries.of_months(batch)
        with ScratchScope():
            lines = Dispatch(tables, series, rules).reported_lines(run_date)
            table.replace(
                summarise_workload(lines, [*series.keys, *SEGMENT_KEYS], rules),
                partitions=batch,
            )
    return pending
