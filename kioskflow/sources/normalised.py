"""Build the input tables from a normalised operational database with header and link tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.operators.joins import lookup
from kioskflow.sources.schemas import (
    ID,
    INT,
    REAL,
    SCHEMAS,
    TEXT,
    TIMESTAMP,
    SchemaError,
    build_schema,
    widen_id_types,
)
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import materialize_until_exit

# Required columns for each source table. `sales` may also have an optional `booked_ts`.
NORMALISED_SCHEMAS = {
    "item_family": build_schema(family_id=ID, short_name=TEXT),
    "item": SCHEMAS["issues"],
    "outlet": build_schema(outlet_id=ID, name=TEXT, locked=INT, max_families=INT),
    "sales": SCHEMAS["retail_ledger"][:-1],
    "contract": build_schema(contract_id=ID, retail=INT),
    "contract_annex": build_schema(annex_id=ID, contract_id=ID),
    "contract_position": build_schema(position_id=ID, annex_id=ID),
    "planned_supply": build_schema(position_id=ID, item_id=ID, supply_ts=TIMESTAMP),
    "receipt": build_schema(
        receipt_id=ID, retail=INT, receipt_ts=TIMESTAMP, receipt_type=INT
    ),
    "receipt_line": build_schema(
        receipt_id=ID, item_id=ID, qty_received=INT, qty_error=INT, weight_g=REAL
    ),
    "channel": build_schema(channel_id=ID, channel_type=INT),
    "channel_form": build_schema(channel_type=INT, form_id=INT),
    "manifest": build_schema(manifest_id=ID, channel_id=ID),
    "trip": build_schema(trip_id=ID),
    "route": build_schema(
        route_id=ID, name=TEXT, air_unload_id=ID, rail_unload_id=ID, wagon=TEXT
    ),
    "destination": build_schema(destination_id=ID, name=TEXT, route_id=ID, org_id=ID),
    "retail_sort_rule": build_schema(org_id=ID, sort_type=INT, valid_until=TIMESTAMP),
    "shipment": build_schema(
        shipment_id=ID,
        manifest_id=ID,
        channel_id=ID,
        destination_id=ID,
        trip_id=ID,
        retail=INT,
        sent_ts=TIMESTAMP,
        number=TEXT,
    ),
    "sack": build_schema(sack_id=ID, shipment_id=ID),
    "sack_line": build_schema(sack_id=ID, item_id=ID, qty=INT),
    "weight_check": build_schema(check_id=ID, sack_id=ID, checked_ts=TIMESTAMP),
    "weight_check_line": build_schema(
        check_line_id=ID, check_id=ID, item_id=ID, qty=INT
    ),
}


def load_normalised_tables(load: Callable[[str], DataFrame]) -> Tables:
    """Build the input tables from source tables that `load` returns by name, e.g. over JDBC.

    Columns are cast to the declared types, so source flags may be booleans. 19-digit IDs remain
    decimals to avoid overflow or collisions. A missing column raises an error. Labour norms and
    issue costs are loaded directly by their input table names.
    """
    source = _NormalisedSource(load)

    def load_and_cast(name: str) -> DataFrame:
        df = getattr(source, name)() if hasattr(source, name) else load(name)
        target_schema = widen_id_types(df.schema, SCHEMAS[name])
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in target_schema)
        )

    return Tables(load_and_cast)


class _NormalisedSource:
    """Denormalises the source tables. Each public method builds the input table of that name."""

    def __init__(self, load: Callable[[str], DataFrame]) -> None:
        self._unchecked = load

    def families(self) -> DataFrame:
        return self._load("item_family").withColumnRenamed("short_name", "family_name")

    def issues(self) -> DataFrame:
        return self._load("item")

    def outlets(self) -> DataFrame:
        column_mapping = {"name": "outlet_name", "locked": "is_locked"}
        return self._load("outlet").withColumnsRenamed(column_mapping)

    def retail_ledger(self) -> DataFrame:
        sales = self._load("sales")
        return (
            sales
            if "booked_ts" in sales.columns
            else sales.withColumn("booked_ts", F.lit(None))
        )

    def planned_supplies(self) -> DataFrame:
        return (
            self._load("planned_supply")
            .transform(self._joined, "contract_position", "position_id", "annex_id")
            .transform(self._joined, "contract_annex", "annex_id", "contract_id")
            .transform(self._joined, "contract", "contract_id", "retail")
        )

    def receipt_lines(self) -> DataFrame:
        header_cols = ("receipt_id", "retail", "receipt_ts", "receipt_type")
        return self._joined(
            self._load("receipt_line"), "receipt", *header_cols, how="inner"
        )

    def manifests(self) -> DataFrame:
        grouped_forms = self._load("channel_form").groupBy("channel_type")
        forms = grouped_forms.agg(F.collect_list("form_id").alias("form_ids"))
        return (
            self._load("manifest")
            .transform(self._null_unless_known, "channel", "channel_id")
            .transform(self._joined, "channel", "channel_id", "channel_type")
            .transform(lookup, forms, "channel_type")
        )

    def routes(self) -> DataFrame:
        return self._load("route").withColumnRenamed("name", "route_name")

    def destinations(self) -> DataFrame:
        rules_agg = F.collect_list(F.struct("sort_type", "valid_until")).alias(
            "sort_rules"
        )
        rules_by_org = self._load("retail_sort_rule").groupBy("org_id").agg(rules_agg)
        destinations = self._load("destination").withColumnRenamed(
            "name", "destination_name"
        )
        return lookup(destinations, rules_by_org, "org_id")

    def shipments(self) -> DataFrame:
        return (
            self._load("shipment")
            .withColumnRenamed("number", "shipment_no")
            .transform(self._null_unless_known, "trip", "trip_id")
            .transform(self._joined, "channel", "channel_id", "channel_type")
        )

    def sack_lines(self) -> DataFrame:
        """Build and materialize sack lines: the largest join, read three times by a report."""
        lines = self._joined(
            self._load("sack_line"), "sack", "sack_id", "shipment_id", how="inner"
        )
        return materialize_until_exit(lines)

    def weight_checks(self) -> DataFrame:
        header_cols = ("check_id", "sack_id", "checked_ts")
        return self._joined(
            self._load("weight_check_line"), "weight_check", *header_cols, how="inner"
        )

    def _load(self, table_name: str) -> DataFrame:
        df = self._unchecked(table_name)
        schema = widen_id_types(df.schema, NORMALISED_SCHEMAS[table_name])
        source_cols = {name.lower() for name in df.columns}
        if missing := [name for name in schema.names if name not in source_cols]:
            raise SchemaError(
                f"{table_name}: {'; '.join(f'{name} is missing' for name in missing)}"
            )
        cast_cols = (
            F.col(field.name).cast(field.dataType).alias(field.name) for field in schema
        )
        return df.select(*cast_cols, *({"booked_ts"} & source_cols))

    def _joined(
        self,
        df: DataFrame,
        table_name: str,
        join_key: str,
        *columns: str,
        how: str = "left",
    ) -> DataFrame:
        headers = self._load(table_name).select(join_key, *columns)
        return lookup(df, headers, join_key, how, hot_in=df.select(join_key))

    def _null_unless_known(
        self, df: DataFrame, table_name: str, foreign_key: str
    ) -> DataFrame:
        valid_keys = self._load(table_name).select(
            foreign_key, F.col(foreign_key).alias("known")
        )
        joined = lookup(df, valid_keys, foreign_key, hot_in=df.select(foreign_key))
        return joined.withColumn(foreign_key, F.col("known")).drop("known")
