"""Load the raw ledger and quarantine bookings that fail validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_month
from kioskflow.functions.numbers import QUANTITY_TYPE, all_not_null
from kioskflow.sources.schemas import SCHEMAS
from kioskflow.sources.stored import StoredTable

ACCEPTED = "accepted"


def validation_status() -> Column:
    """Return a booking's first validation error, or `ACCEPTED` if it passes all checks."""
    return (
        F.when(
            ~all_not_null("region_id", "outlet_id", "family_id", "item_id"),
            "missing_id",
        )
        .when(F.col("supply_ts").isNull(), "missing_time")
        .when(F.col("received").isNull() & F.col("sold_signed").isNull(), "no_quantity")
        .when(F.col("ready").isin(0, 1), ACCEPTED)
        .otherwise("bad_flag")
    )


class ValidatedLedger:
    """A table of accepted bookings partitioned by supply month, with rejected bookings quarantined.

    Quarantined rows are stored in the null partition, so a single write overwrites both sets.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            f"{SCHEMAS['retail_ledger'].toDDL()}, verdict string, supply_month date"
        )
        self.table = StoredTable(spark, path, schema, partition_by="supply_month")

    def load(self, ledger: DataFrame) -> None:
        """Overwrite the table with the bookings in `ledger`, without cleaning or deduplicating them."""
        supply_month = F.when(
            F.col("verdict") == ACCEPTED, truncate_to_month("supply_ts")
        )
        validated = ledger.withColumn("verdict", validation_status())
        self.table.replace(validated.withColumn("supply_month", supply_month))

    def accepted(self) -> DataFrame:
        return self.table.read().where(all_not_null("supply_month")).drop("verdict")

    def quarantined(self) -> DataFrame:
        return (
            self.table.read().where(F.col("supply_month").isNull()).drop("supply_month")
        )

    def control_totals(self) -> DataFrame:
        """Return booking counts and quantity totals per validation status and supply month."""
        return (
            self.table.read()
            .groupBy("verdict", truncate_to_month("supply_ts").alias("month_start"))
            .agg(
                F.count("*").alias("bookings"),
                F.sum("received").cast(QUANTITY_TYPE).alias("received"),
                F.sum("sold_signed").cast(QUANTITY_TYPE).alias("sold_signed"),
            )
        )
