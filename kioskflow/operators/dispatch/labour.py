"""Convert workload measures to staff hours using the time norms in effect on each day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_day
from kioskflow.functions.numbers import all_not_null, coalesce_zero
from kioskflow.functions.text import normalise_name
from kioskflow.operators.dispatch.workload import additive_measures
from kioskflow.operators.joins import lookup

# Maps each measure to the norms column that holds its minutes per unit.
NORM_MINUTE_COLUMNS = {
    "manifests": "manifest_min",
    "shipments": "shipment_min",
    "sacks": "sack_min",
    "pack_picks": "pack_pick_min",
    "loose_picks": "loose_pick_min",
    "paper_pages": "page_min",
}


def compute_daily_hours(
    lines: DataFrame, norms: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate reported lines into measures and `hours` per day, `group_keys` and sort mode.

    Each day uses the latest norm for its sort mode as of the start of that day, with ties broken by
    the highest `norm_id`. `hours` is null if no norm applies. Null minutes in a norm are treated as
    zero.
    """
    daily_workload = (
        lines.groupBy(
            truncate_to_day("sent_ts").alias("sent_date"), *group_keys, "sort_mode"
        )
        .agg(*additive_measures())
        .select("sent_date", *group_keys, "sort_mode", *NORM_MINUTE_COLUMNS)
    )
    revision = F.struct("valid_from", "norm_id", *NORM_MINUTE_COLUMNS.values())
    # Only the latest revision as of each midnight can apply, so keep at most one per mode and day.
    revisions = (
        norms.where(all_not_null("valid_from"))
        .withColumn("eve", F.col("valid_from") - F.expr("INTERVAL 1 MICROSECOND"))
        .groupBy(normalise_name("sort_mode").alias("mode_key"), truncate_to_day("eve"))
        .agg(F.max(revision).alias("revision"))
        .groupBy("mode_key")
        .agg(F.collect_list("revision").alias("revisions"))
    )
    day_start = F.col("sent_date").cast("timestamp_ntz")
    norm = F.col("norm")
    effective_norm = F.array_max(
        F.filter("revisions", lambda rev: rev["valid_from"] <= day_start)
    )
    minutes = sum(
        coalesce_zero(F.col(measure) * norm[name])
        for measure, name in NORM_MINUTE_COLUMNS.items()
    )
    hours = F.when(norm.isNotNull(), minutes / 60).alias("hours")
    return (
        lookup(
            daily_workload.withColumn("mode_key", normalise_name("sort_mode")),
            revisions,
            "mode_key",
        )
        .withColumn("norm", effective_norm)
        .select(*daily_workload.columns, norm["norm_id"].alias("norm_id"), hours)
    )
