"""Jobs that combine the forecast and workload reports as detail rows or control totals."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.operators.dispatch.workload import SEGMENT_KEYS
from kioskflow.operators.retail.deliveries import PAIR_KEYS
from kioskflow.periods import Period
from kioskflow.plans import forecast, workload
from kioskflow.plans.defaults import PERIOD, RUN_DATE
from kioskflow.rules import DispatchRules
from kioskflow.sources.catalog import publish

FORECAST_MEASURES = ["planned_issues", "score", "order_qty"]


def report_control_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    shift: int = 0,
    region_id: int | None = None,
    leaflet_max_g: float = DispatchRules.leaflet_max_g,
    large_run_min: float = DispatchRules.large_run_min,
    begin: datetime = PERIOD.begin,
    end: datetime = PERIOD.end,
    store: str | None = None,
) -> DataFrame:
    """Publish the forecast and workload reports and total them to reconcile runs or sources.

    One row per report, segment and measure, summed from the published `forecast_report` and
    `dispatch_report` tables. The forecast is segmented by region and the workload by product.
    """
    orders_df = forecast.retail_forecast(
        spark,
        data_dir,
        run_date=run_date,
        shift=shift,
        region_id=region_id,
        table="forecast_report",
        store=store,
    )
    thresholds = {"leaflet_max_g": leaflet_max_g, "large_run_min": large_run_min}
    workload_df = workload.dispatch_workload(
        spark, data_dir, **thresholds, begin=begin, end=end, run_date=run_date
    ).transform(publish, "dispatch_report", store)
    return _totals(orders_df, "forecast", "region_id", FORECAST_MEASURES).union(
        _totals(
            workload_df, "dispatch", "product", workload_df.columns[len(SEGMENT_KEYS) :]
        )
    )


def reports_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    period: Period = PERIOD,
    table: str = "forecast_by_key",
    store: str | None = None,
) -> DataFrame:
    """Publish the forecast and union it with the workload, retaining the source system's keys.

    One row per region, outlet and title for `forecast`, and one per shipment and product for
    `dispatch`, for loading back into the source. Key types are preserved, even for 19-digit IDs.
    """
    orders_df = forecast.retail_forecast(
        spark, data_dir, run_date=run_date, table=table, store=store
    )
    workload_df = workload.workload_by_shipment(
        spark, data_dir, period=period, run_date=run_date
    )
    forecast_cols = [*PAIR_KEYS, "row_no", "outlet_rank", "score", "order_qty"]
    dispatch_df = workload_df.drop("shipment_no", "suffix", "pickup")
    return orders_df.select(
        F.lit("forecast").alias("report"), *forecast_cols
    ).unionByName(
        dispatch_df.withColumn("report", F.lit("dispatch")), allowMissingColumns=True
    )


def _totals(
    rows: DataFrame, report: str, segment_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    return (
        rows.groupBy(
            F.lit(report).alias("report"),
            F.col(segment_col).cast("string").alias("segment"),
        )
        .agg(*(F.sum(name).cast("double").alias(name) for name in measure_cols))
        .unpivot(["report", "segment"], list(measure_cols), "measure", "total")
    )
