"""Segmentation of outlets into peer groups that sell a similar mix of titles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kioskflow.functions.numbers import all_not_null
from kioskflow.operators.joins import lookup
from kioskflow.operators.ordering import with_row_numbers
from kioskflow.operators.retail.deliveries import filter_confirmed
from kioskflow.sources.workspace import materialize, tabulate

# Squared distances below this threshold are treated as floating-point error.
SAME_MIX_TOLERANCE = 1e-14


def segment_outlets(
    ledger: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster outlets that have sales with k-means, using each title's share of sales as features.

    `distance` is the squared distance from an outlet's sales mix to its segment's centroid. No
    segment is left empty if there are at least `num_segments` distinct mixes.
    """
    mixes, num_titles = _compute_sales_mixes(ledger)
    if num_titles == 0:
        assignments = mixes.withColumn("segment", F.lit(0))
    else:
        vectors = mixes.withColumn("features", _to_sparse_vector(num_titles))
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-4, predictionCol="segment"
        )
        assignments = kmeans.fit(vectors).transform(vectors).drop("features")
    with_distance = _fill_empty_segments(materialize(assignments), num_segments)
    families_sold = F.array_size("places").cast("long").alias("families_sold")
    return with_distance.select("outlet_id", families_sold, "segment", "distance")


def _compute_sales_mixes(ledger: DataFrame) -> tuple[DataFrame, int]:
    """Return each outlet's title indices (`places`) and `shares`, and the number of titles sold."""
    sales = tabulate(
        filter_confirmed(ledger)
        .where(all_not_null("outlet_id", "family_id"))
        .groupBy("outlet_id", "family_id")
        .agg((-F.sum("sold_signed")).cast("double").alias("sales"))
        .where(F.col("sales") > 0)
    )
    sold_titles = sales.select("family_id").distinct()
    title_index = tabulate(
        with_row_numbers(sold_titles, ["family_id"], {"title_no": []})
    )
    entry = F.struct((F.col("title_no") - 1).cast("int").alias("place"), "sales")
    mixes = (
        lookup(sales, title_index, "family_id")
        .groupBy("outlet_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.sum("sales").alias("total"),
        )
        .select(
            "outlet_id",
            F.col("entries.place").alias("places"),
            F.transform("entries.sales", lambda x: x / F.col("total")).alias("shares"),
        )
    )
    return materialize(mixes.sortWithinPartitions("outlet_id")), title_index.count()


def _to_sparse_vector(num_titles: int) -> Column:
    """Convert a mix to a sparse MLlib vector via JSON, the only way that avoids a Python UDF."""
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(num_titles).alias("size"),
        F.col("places").alias("indices"),
        F.col("shares").alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector.alias("vector"))), schema)["vector"]


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Add each outlet's squared `distance` to its centroid, reading only its non-zero entries."""
    entries = assignments.select(
        "outlet_id", "segment", F.inline(F.arrays_zip("places", "shares"))
    )
    sums = entries.groupBy("segment", "places").agg(F.sum("shares").alias("shares"))
    centroids = lookup(sums, assignments.groupBy("segment").count(), "segment").select(
        "segment", "places", (F.col("shares") / F.col("count")).alias("mean")
    )
    share, mean = F.col("shares"), F.col("mean")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean * mean).alias("from_origin")
    )
    corrections = (
        lookup(entries, centroids, ["segment", "places"])
        .groupBy("outlet_id")
        .agg(F.sum(share * (share - 2 * mean)).alias("correction"))
    )
    distance = F.greatest(F.col("from_origin") + F.col("correction"), F.lit(0.0))
    joined = lookup(assignments, squared_norms, "segment").join(
        corrections, "outlet_id"
    )
    return joined.select(*assignments.columns, distance.alias("distance"))


def _fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Fill each segment that k-means left empty with the mix farthest from its own centroid."""
    used_segments = {
        row["segment"] for row in assignments.select("segment").distinct().collect()
    }
    with_distance = _with_centroid_distance(assignments)
    for empty_segment in sorted(set(range(num_segments)) - used_segments):
        farthest = with_distance.orderBy(F.desc("distance"), "outlet_id").first()
        if farthest is None or farthest["distance"] < SAME_MIX_TOLERANCE:
            break
        has_same_titles = F.col("places") == F.lit(farthest["places"])
        has_same_mix = has_same_titles & (F.col("shares") == F.lit(farthest["shares"]))
        segment = F.when(has_same_mix, empty_segment).otherwise(F.col("segment"))
        assignments = assignments.withColumn("segment", segment)
        with_distance = _with_centroid_distance(assignments)
    return with_distance
