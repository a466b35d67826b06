"""Linear trends in demand."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.dates import truncate_to_day
from kioskflow.functions.numbers import all_not_null


def fit_demand_trends(deliveries: DataFrame, origin: date) -> DataFrame:
    """Fit a linear regression of delivery demand on days since `origin`, per region and title.

    The slope and intercept are null for a title that was supplied on only one day.
    """
    day_offset = F.date_diff(truncate_to_day("supply_ts"), F.lit(origin))
    demand = F.col("demand").cast("double")
    has_multiple_days = F.min(day_offset) < F.max(day_offset)
    return (
        deliveries.where(all_not_null("demand"))
        .groupBy("region_id", "family_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.avg(demand).alias("mean_demand"),
            F.when(has_multiple_days, F.regr_slope(demand, day_offset)).alias("slope"),
            F.when(has_multiple_days, F.regr_intercept(demand, day_offset)).alias(
                "intercept"
            ),
        )
    )
