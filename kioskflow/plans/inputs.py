"""Load the input tables specified by a job's `data_dir`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kioskflow.operators.quality.ledger_load import ValidatedLedger
from kioskflow.sources.normalised import load_normalised_tables
from kioskflow.sources.tables import Tables
from kioskflow.streaming.retail import get_price_table

CATALOG, NORMALISED = "catalog:", "normalised:"
LEDGER, PRICES = "ledger=", "prices="


def open_tables(spark: SparkSession, source: str) -> Tables:
    """Load the input tables from a source string in one of these formats:

    - `FOLDER`: Parquet files or directories named `<name>.parquet`;
    - `catalog:DATABASE`: tables in the Spark catalog;
    - `normalised:` followed by either of the above: operational tables, denormalised on load;
    - `SOURCE,ledger=STORE`: override the ledger with bookings accepted by `ledger_validated_load`;
    - `SOURCE,prices=STORE`: override the prices with those maintained by `stream_family_prices`.
    """
    base_source, _, override = source.rpartition(",")
    if override.startswith(LEDGER):
        ledger = ValidatedLedger(spark, override.removeprefix(LEDGER))
        _require_store_exists(ledger.table.exists(), override)
        return open_tables(spark, base_source).replacing(
            retail_ledger=ledger.accepted()
        )
    if override.startswith(PRICES):
        prices = get_price_table(spark, override.removeprefix(PRICES))
        _require_store_exists(prices.exists(), override)
        return open_tables(spark, base_source).replacing(prices=prices.read())
    if source.startswith(NORMALISED):
        return load_normalised_tables(
            _make_table_loader(spark, source.removeprefix(NORMALISED))
        )
    if source.startswith(CATALOG):
        return Tables.from_catalog(spark, source.removeprefix(CATALOG))
    return Tables.from_parquet(spark, source)


def _make_table_loader(spark: SparkSession, source: str) -> Callable[[str], DataFrame]:
    if source.startswith(CATALOG):
        return lambda name: spark.table(f"{source.removeprefix(CATALOG)}.{name}")
    return lambda name: spark.read.parquet(f"{source}/{name}.parquet")


def _require_store_exists(exists: bool, override: str) -> None:
    """Raise if the store is missing, so a mistyped path is not read as an empty table."""
    if not exists:
        raise FileNotFoundError(f"Nothing is stored at {override}")
