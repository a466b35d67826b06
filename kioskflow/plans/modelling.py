"""Jobs that fit statistical models to the retail ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kioskflow.models.anomalies import detect_booking_anomalies
from kioskflow.models.censored import estimate_demand_rates
from kioskflow.models.cold_start import predict_cold_start_rates
from kioskflow.models.elasticity import estimate_price_elasticities
from kioskflow.models.factors import fit_factor_rates
from kioskflow.models.margins import compute_optimal_orders
from kioskflow.models.outcomes import DeliveryOutcomeModels
from kioskflow.models.segments import segment_outlets
from kioskflow.models.trends import fit_demand_trends
from kioskflow.operators.retail.deliveries import get_complete_deliveries
from kioskflow.operators.retail.demand import Demand
from kioskflow.periods import history_window
from kioskflow.plans.defaults import PERIOD, RUN_DATE, BACKTEST_RUN_DATE
from kioskflow.plans.inputs import open_tables

TREND_ORIGIN = PERIOD.begin.date()


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_complete_deliveries(open_tables(spark, data_dir).retail_ledger)


def censored_demand_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand from sales censored by sell-outs, instead of applying a flat uplift.

    One row per region, outlet and title. The rate is null if every delivery sold out.
    """
    return estimate_demand_rates(_deliveries(spark, data_dir))


def margin_optimal_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order quantities that maximise expected profit, given demand and trade terms.

    One row per region, open outlet and title with a history, including expected sales and profit.
    """
    return compute_optimal_orders(open_tables(spark, data_dir))


def family_demand_trends(
    spark: SparkSession, data_dir: str, *, origin: date = TREND_ORIGIN
) -> DataFrame:
    """Fit linear demand trends to show where a simple average is misleading.

    One row per region and title, with the slope per day and the fitted demand at `origin`.
    """
    return fit_demand_trends(_deliveries(spark, data_dir), origin)


def title_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's price elasticity of demand, controlling for outlet and issue.

    One row per title. The slope is null if outlet and issue explain nearly all price variation.
    """
    return estimate_price_elasticities(open_tables(spark, data_dir).retail_ledger)


def outlet_family_factors(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Model demand as the product of outlet and title factors to estimate cold-start rates.

    One row per region, open outlet and title.
    """
    return fit_factor_rates(
        Demand.of(open_tables(spark, data_dir), history_window(run_date))
    )


def cold_start_rate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    tested_run_date: date = BACKTEST_RUN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Predict cold-start rates for an earlier run and compare them with the actual rates.

    One row per cold start. The model uses no deliveries after that run's history window.
    """
    tables = open_tables(spark, data_dir)
    return predict_cold_start_rates(
        tables, history_window(tested_run_date), history_window(run_date)
    )


def delivery_sales_model(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict sales for each delivery in a run's history window from earlier deliveries.

    One row per delivery, with actual sales and a naive baseline for model evaluation.
    """
    return DeliveryOutcomeModels(
        _deliveries(spark, data_dir), history_window(run_date)
    ).sales()


def sellout_risk_model(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict sell-out risk for each delivery in a run's history window from earlier deliveries.

    One row per delivery, with the sell-out probability and the actual outcome.
    """
    return DeliveryOutcomeModels(
        _deliveries(spark, data_dir), history_window(run_date)
    ).sellout_risk()


def outlet_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster outlets by title sales mix into peer groups for assortment planning.

    One row per outlet with sales, including its distance from the segment centroid.
    """
    return segment_outlets(open_tables(spark, data_dir).retail_ledger, segments, seed)


def booking_anomaly_detection(
    spark: SparkSession, data_dir: str, *, threshold: float = 4.5
) -> DataFrame:
    """Flag outlier quantities and prices that could distort orders and scores.

    One row per booking and anomalous value, with the expected value and an anomaly score.
    """
    return detect_booking_anomalies(
        open_tables(spark, data_dir).retail_ledger, threshold
    )
