"""Detect issues that were supplied to a region but not to an outlet that carries the title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kioskflow.functions.picks import canonical_item
from kioskflow.operators.joins import lookup
from kioskflow.operators.retail.deliveries import PAIR_KEYS
from kioskflow.sources.workspace import tabulate

TITLE_KEYS = ["region_id", "family_id"]
ISSUE_KEYS = [*TITLE_KEYS, "canonical_item_id"]


def find_missed_issues(deliveries: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the canonical issues an outlet missed between two it received, with the gap length.

    A title's issues are numbered by their first supply to the region. Gaps are detected between
    an outlet's consecutive issue numbers, which avoids cross joining outlets with issues. Each
    window partition holds at most the issues of one title.
    """
    supplied = tabulate(
        deliveries.where(F.col("received") > 0)
        .transform(lookup, issues.drop("family_id"), "item_id", "inner")
        .groupBy(*PAIR_KEYS, canonical_item().alias("canonical_item_id"))
        .agg(F.min("supply_ts").alias("supply_ts"))
    )
    title_window = Window.partitionBy(*TITLE_KEYS).orderBy(
        "first_supply_ts", "canonical_item_id"
    )
    numbered = tabulate(
        supplied.groupBy(*ISSUE_KEYS)
        .agg(
            F.min("supply_ts").alias("first_supply_ts"),
            F.count("*").alias("outlets_supplied"),
        )
        .withColumn("number", F.row_number().over(title_window).cast("long"))
    )
    number, gap = F.col("number"), F.col("gap_issues")
    previous_number = F.lag(number).over(Window.partitionBy(*PAIR_KEYS).orderBy(number))
    missed = (
        lookup(supplied, numbered.select(*ISSUE_KEYS, number), ISSUE_KEYS)
        .withColumn("gap_issues", number - previous_number - 1)
        .where(gap > 0)
        .select(
            *PAIR_KEYS,
            gap,
            F.explode(F.sequence(number - gap, number - 1)).alias("number")
        )
    )
    enriched = lookup(missed, numbered, [*TITLE_KEYS, "number"])
    return enriched.select(
        *PAIR_KEYS, "canonical_item_id", "first_supply_ts", "outlets_supplied", gap
    )
