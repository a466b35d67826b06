"""Referential integrity checks for null and dangling foreign keys, which silently drop rows in joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.functions.numbers import coalesce_zero
from kioskflow.sources.tables import Tables

# Table name -> key column referenced by foreign keys.
PRIMARY_KEYS = {
    "issues": "item_id",
    "families": "family_id",
    "outlets": "outlet_id",
    "shipments": "shipment_id",
    "sack_lines": "sack_id",
    "manifests": "manifest_id",
    "destinations": "destination_id",
    "routes": "route_id",
}

# Table name -> {foreign key column: referenced table}.
FOREIGN_KEYS = {
    "retail_ledger": {
        "item_id": "issues",
        "family_id": "families",
        "outlet_id": "outlets",
    },
    "planned_supplies": {"item_id": "issues"},
    "receipt_lines": {"item_id": "issues"},
    "sack_lines": {"item_id": "issues", "shipment_id": "shipments"},
    "weight_checks": {"item_id": "issues", "sack_id": "sack_lines"},
    "issues": {"main_item_id": "issues", "family_id": "families"},
    "shipments": {"manifest_id": "manifests", "destination_id": "destinations"},
    "destinations": {"route_id": "routes"},
    "routes": {"air_unload_id": "routes", "rail_unload_id": "routes"},
}


def _get_foreign_key_values(tables: Tables, table_name: str) -> DataFrame:
    """Unpivot the table's foreign key columns into rows, so that one scan covers all of them."""
    fk_structs = (
        F.struct(
            F.lit(f"{table_name}.{column}").alias("link"),
            F.lit(referenced_table).alias("target"),
            F.col(column).alias("id"),
        )
        for column, referenced_table in FOREIGN_KEYS[table_name].items()
    )
    return getattr(tables, table_name).select(F.inline(F.array(*fk_structs)))


def _get_primary_key_values(tables: Tables, table_name: str) -> DataFrame:
    df = getattr(tables, table_name)
    return df.select(
        F.lit(table_name).alias("target"), F.col(PRIMARY_KEYS[table_name]).alias("id")
    )


def audit_foreign_keys(tables: Tables) -> DataFrame:
    """Count the total, null and dangling references for each foreign key in `FOREIGN_KEYS`.

    Rows are pre-aggregated by id to avoid skew: a hot key contributes only one row to the join.
    """
    fk_values = reduce(
        DataFrame.unionByName,
        (_get_foreign_key_values(tables, table) for table in FOREIGN_KEYS),
    )
    pk_values = reduce(
        DataFrame.unionByName,
        (_get_primary_key_values(tables, table) for table in PRIMARY_KEYS),
    )
    fk_counts = (
        fk_values.groupBy("link", "target", "id")
        .count()
        .join(
            pk_values.distinct().withColumn("found", F.lit(True)),
            ["target", "id"],
            "left",
        )
    )
    # Add a placeholder row per foreign key so that empty tables still appear in the result.
    fk_names = [
        f"{table}.{column}"
        for table, columns in FOREIGN_KEYS.items()
        for column in columns
    ]
    placeholders = fk_values.sparkSession.range(1).select(
        F.explode(F.lit(fk_names)).alias("link")
    )

    row_count = F.col("count")
    is_null = F.col("id").isNull()
    is_dangling = ~is_null & F.col("found").isNull()
    return (
        fk_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            coalesce_zero(F.sum(row_count)).alias("total_rows"),
            coalesce_zero(F.sum(F.when(is_null, row_count))).alias("null_rows"),
            coalesce_zero(F.sum(F.when(is_dangling, row_count))).alias("dangling_rows"),
            F.count_if(is_dangling).alias("dangling_ids"),
        )
    )
