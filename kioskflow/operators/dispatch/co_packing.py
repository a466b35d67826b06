"""Co-occurrence analysis of titles packed in the same sack.

Every pair of titles in a sack yields an output row, so the work per sack is bounded by the output
size. The main risk is skew: a sack with very many titles must not end up in a single task. Lines
are therefore deduplicated by sack and title, large sacks are split into tiles that are distributed
across tasks, and pairs are aggregated map-side instead of being shuffled individually.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import all_not_null
from kioskflow.operators.joins import fan_out_join, lookup
from kioskflow.sources.workspace import tabulate

TITLES_PER_TILE = 128


def get_distinct_sack_titles(sack_lines: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the distinct (sack, title) pairs from lines with a known title and a positive quantity."""
    issues_with_title = issues.where(all_not_null("family_id"))
    lines = sack_lines.where(F.col("qty") > 0)
    matched_lines = lookup(lines, issues_with_title, "item_id", "inner", hot_in=lines)
    return matched_lines.select("sack_id", "family_id").distinct()


def _split_into_tiles(sack_titles: DataFrame, titles_per_tile: int) -> DataFrame:
    """Hash each sack's titles into arrays of up to roughly `titles_per_tile`. Most sacks need only one."""
    large_sacks = tabulate(
        sack_titles.groupBy("sack_id")
        .agg(F.ceil(F.count("*") / titles_per_tile).alias("tiles"))
        .where(F.col("tiles") > 1)
    )
    return (
        lookup(sack_titles, large_sacks, "sack_id")
        .groupBy("sack_id", F.pmod(F.xxhash64("family_id"), "tiles").alias("tile"))
        .agg(F.collect_list("family_id").alias("titles"))
    )


def _count_shared_sacks(tiles: DataFrame) -> DataFrame:
    """Count the sacks per pair of titles, both within each tile and across the tiles of a large sack."""
    same_tile_pairs = tiles.select("titles", F.col("titles").alias("partners"))
    large_sack_tiles = tiles.where(all_not_null("tile"))
    partner_tiles = large_sack_tiles.withColumnsRenamed(
        {"tile": "partner_tile", "titles": "partners"}
    )
    cross_tile_pairs = (
        fan_out_join(large_sack_tiles, partner_tiles, ["sack_id"], salt_by="tile")
        .where(F.col("tile") != F.col("partner_tile"))
        .select("titles", "partners")
    )
    return (
        same_tile_pairs.unionByName(cross_tile_pairs)
        .withColumn("family_a", F.explode("titles"))
        .withColumn("family_b", F.explode("partners"))
        .where(F.col("family_a") < F.col("family_b"))
        .groupBy("family_a", "family_b")
        .agg(F.count("*").alias("sacks_both"))
    )


def find_co_packed_titles(
    sack_lines: DataFrame, issues: DataFrame, titles_per_tile: int = TITLES_PER_TILE
) -> DataFrame:
    """Return the co-occurrence count and `lift` for each pair of titles that share a sack."""
    sack_titles = tabulate(get_distinct_sack_titles(sack_lines, issues))
    total_sacks = sack_titles.select("sack_id").distinct().count()
    sack_counts = sack_titles.groupBy("family_id").count()
    expected_count = (
        F.col("sacks_a").cast("double") * F.col("sacks_b") / max(total_sacks, 1)
    )
    return (
        _count_shared_sacks(_split_into_tiles(sack_titles, titles_per_tile))
        .transform(lookup, sack_counts.toDF("family_a", "sacks_a"), "family_a")
        .transform(lookup, sack_counts.toDF("family_b", "sacks_b"), "family_b")
        .withColumn("lift", F.col("sacks_both") / expected_count)
    )
