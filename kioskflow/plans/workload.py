"""The dispatch workload report and its breakdowns."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from kioskflow.functions.text import normalise_name
from kioskflow.operators.dispatch.backfill import backfill_months, open_monthly_table
from kioskflow.operators.dispatch.cube import LEVELS, WorkloadCube
from kioskflow.operators.dispatch.labour import compute_daily_hours
from kioskflow.operators.dispatch.lines import Dispatch
from kioskflow.operators.dispatch.workload import (
    SEGMENT_KEYS,
    rollup_by_branch,
    summarise_by_shipment,
    sum_pages_by_form,
    fill_null_sort_type,
    summarise_workload,
    sweep_class_thresholds,
)
from kioskflow.periods import Period
from kioskflow.plans.defaults import PERIOD, PERIOD_MONTHS, RUN_DATE
from kioskflow.plans.inputs import open_tables
from kioskflow.rules import DispatchRules
from kioskflow.sources.workspace import new_scratch_path


def _build_dispatch(
    spark: SparkSession, data_dir: str, period: Period, *limits: float
) -> Dispatch:
    return Dispatch(open_tables(spark, data_dir), period, DispatchRules(*limits))


def dispatch_workload(
    spark: SparkSession,
    data_dir: str,
    *,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
    begin: datetime = PERIOD.begin,
    end: datetime = PERIOD.end,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report manifests, shipments, sacks, picks, and film and paper usage per segment.

    One row per sort type, product and sort mode, ordered by those columns.
    """
    dispatch = _build_dispatch(
        spark, data_dir, Period(begin, end), leaflet_max_g, large_run_min
    )
    report = summarise_workload(
        dispatch.reported_lines(run_date), SEGMENT_KEYS, dispatch.rules
    )
    return fill_null_sort_type(report).orderBy(*SEGMENT_KEYS)


def workload_summed_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
    period: Period = PERIOD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report the workload without double-counting lines that have repeated weight checks.

    Same grain as `dispatch_workload`, with checked copies summed over all time.
    """
    dispatch = _build_dispatch(spark, data_dir, period, leaflet_max_g, large_run_min)
    lines = dispatch.reported_lines(run_date, summed_checks=True)
    return fill_null_sort_type(summarise_workload(lines, SEGMENT_KEYS)).orderBy(
        *SEGMENT_KEYS
    )


def paper_by_form(
    spark: SparkSession,
    data_dir: str,
    *,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
    period: Period = PERIOD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Break down each segment's page count by form.

    One row per segment. The six form columns sum to the workload report's `paper_pages`.
    """
    dispatch = _build_dispatch(spark, data_dir, period, leaflet_max_g, large_run_min)
    lines = dispatch.reported_lines(run_date)
    return fill_null_sort_type(sum_pages_by_form(lines))


def workload_by_suffix_pickup(
    spark: SparkSession,
    data_dir: str,
    *,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
    period: Period = PERIOD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Break down the workload by waybill suffix and customer pickup.

    One row per segment, suffix and pickup type. Suffixes are case-insensitive.
    """
    dispatch = _build_dispatch(spark, data_dir, period, leaflet_max_g, large_run_min)
    lines = dispatch.reported_lines(run_date)
    keyed_lines = lines.withColumn("suffix_key", normalise_name("suffix"))
    return fill_null_sort_type(
        summarise_workload(keyed_lines, [*SEGMENT_KEYS, "suffix_key", "pickup"])
    )


def workload_by_shipment(
    spark: SparkSession,
    data_dir: str,
    *,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
    period: Period = PERIOD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Break down the workload by waybill, to trace segment totals to individual shipments.

    One row per shipment and product.
    """
    dispatch = _build_dispatch(spark, data_dir, period, leaflet_max_g, large_run_min)
    return fill_null_sort_type(summarise_by_shipment(dispatch, run_date))


def branch_workload_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
    period: Period = PERIOD,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Aggregate the workload by receiving branch and product, with subtotals and a grand total.

    One row per branch and product, per branch, per product and overall, identified by `level`.
    """
    dispatch = _build_dispatch(spark, data_dir, period, leaflet_max_g, large_run_min)
    return rollup_by_branch(dispatch.reported_lines(run_date))


def workload_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    run_date: date = RUN_DATE,
    leaflet_limits: Sequence[int] = (20, 50, 100),
    run_limits: Sequence[int] = (100, 1000, 10000),
) -> DataFrame:
    """Compare the workload per product across leaflet and large-run thresholds.

    One row per threshold combination and product.
    """
    return sweep_class_thresholds(
        _build_dispatch(spark, data_dir, period), run_date, leaflet_limits, run_limits
    )


def workload_labour_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
    begin: datetime = PERIOD.begin,
    end: datetime = PERIOD.end,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Convert the workload to daily labour hours per segment, using the norms effective each day.

    One row per day, sort type, product and sort mode. Daily values sum to `dispatch_workload`.
    """
    dispatch = _build_dispatch(
        spark, data_dir, Period(begin, end), leaflet_max_g, large_run_min
    )
    lines = dispatch.reported_lines(run_date)
    return compute_daily_hours(
        lines, dispatch.tables.labour_norms, ["sort_type", "product"]
    )


def workload_cube_store(
    spark: SparkSession,
    data_dir: str,
    *,
    begin: datetime = PERIOD.begin,
    end: datetime = PERIOD.end,
    run_date: date = RUN_DATE,
    refresh: bool = True,
    leaflet_limits: Sequence[int] = (30, 80),
    run_limits: Sequence[int] = (200, 2000),
    levels: Sequence[str] = tuple(LEVELS),
    store: str | None = None,
) -> DataFrame:
    """Materialise a period's workload cube and query the report and drill-downs at any thresholds.

    One row per threshold pair, level and group. The two threshold lists are paired by position.
    If `refresh` is false, the stored cube is queried without reading any input table.
    """
    cube = WorkloadCube(
        spark, store or new_scratch_path(spark, "workload-cube"), Period(begin, end)
    )
    if refresh:
        cube.store(open_tables(spark, data_dir), run_date)
    return cube.answer(list(zip(leaflet_limits, run_limits, strict=True)), levels)


def monthly_workload_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
    months: Sequence[date] = PERIOD_MONTHS,
    redo: Sequence[date] = (),
    months_per_pass: int = 12,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Backfill the workload report for months missing from the store or listed in `redo`.

    One row per month and segment. Classes and shares are computed independently for each month.
    A stored month retains its original thresholds until it is recomputed.
    """
    tables = open_tables(spark, data_dir)
    rules = DispatchRules(leaflet_max_g, large_run_min)
    table = open_monthly_table(
        spark, store or new_scratch_path(spark, "monthly-workload")
    )
    backfill_months(
        table,
        tables,
        months,
        run_date,
        rules,
        redo=redo,
        months_per_pass=months_per_pass,
    )
    return table.read()
