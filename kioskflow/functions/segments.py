"""Rules for classifying issues into product segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kioskflow.rules import DispatchRules


def is_large_run(rules: DispatchRules) -> Column:
    return F.col("qty") >= rules.large_run_min


def is_leaflet(rules: DispatchRules) -> Column:
    """Check whether an issue is light enough to be a leaflet. False if its weight is null."""
    return F.coalesce(F.col("min_weight_g") <= rules.leaflet_max_g, F.lit(False))


def product_segment(rules: DispatchRules) -> Column:
    """Return an issue class's segment; null unless its flag is retail (1) or subscription (0)."""
    labels = rules.labels
    subscription_segment = (
        F.when(is_leaflet(rules), labels.leaflet)
        .when(is_large_run(rules), labels.large_run)
        .otherwise(labels.subscription)
    )
    return F.when(F.col("retail") == 1, labels.retail).when(
        F.col("retail") == 0, subscription_segment
    )
