"""Data quality and reconciliation jobs for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from kioskflow.operators.dispatch.checks import find_check_discrepancies
from kioskflow.operators.quality import reconciliation
from kioskflow.operators.quality.lateness import compute_booking_delays
from kioskflow.operators.quality.ledger_load import ValidatedLedger
from kioskflow.operators.quality.links import audit_foreign_keys
from kioskflow.periods import Period
from kioskflow.plans.defaults import PERIOD
from kioskflow.plans.inputs import open_tables
from kioskflow.sources.workspace import new_scratch_path


def ledger_validated_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load the ledger by supply month, quarantine invalid rows, and return control totals.

    One row per `verdict` and supply month, computed from the stored accepted and quarantined rows.
    A rerun overwrites all stored data.
    """
    validated_ledger = ValidatedLedger(
        spark, store or new_scratch_path(spark, "validated-ledger")
    )
    validated_ledger.load(open_tables(spark, data_dir).retail_ledger)
    return validated_ledger.control_totals()


def booking_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of booking delays per region, to help schedule forecast runs.

    One row per region and whole week of delay.
    """
    return compute_booking_delays(open_tables(spark, data_dir).retail_ledger)


def reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned foreign keys that cause the forecast and reports to drop rows.

    One row for each of the sixteen foreign key columns.
    """
    return audit_foreign_keys(open_tables(spark, data_dir))


def dispatch_line_reconciliation(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Classify each sack line by why the workload report drops it or how often it is counted.

    One row per outcome (`fate`). The `lines` column sums to the total number of sack lines.
    """
    return reconciliation.reconcile_sack_lines(open_tables(spark, data_dir), period)


def weight_check_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each sack's latest weight check and its packed quantities.

    One row per mismatched sack and issue, classified as `missing`, `foreign`, `short` or `over`.
    """
    tables = open_tables(spark, data_dir)
    return find_check_discrepancies(tables.weight_checks, tables.sack_lines)


def supply_plan_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the planned issues that the warehouse received on time, late or not at all.

    One row per contract.
    """
    tables = open_tables(spark, data_dir)
    return reconciliation.compute_plan_fulfilment(
        tables.planned_supplies, tables.receipt_lines
    )


def dispatched_vs_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile retail copies dispatched to each branch with those its outlets booked as received.

    One row per region and main issue present in either source, with no date filter.
    """
    return reconciliation.reconcile_dispatched_and_booked(open_tables(spark, data_dir))
