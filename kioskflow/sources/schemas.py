"""Schema definitions for the input tables.

A *family* is a title and an *item* is one issue of it. The first column of `families`, `issues`,
`outlets`, `manifests`, `routes`, `destinations`, `shipments`, `weight_checks`, `labour_norms` and
`issue_costs` is a unique key. No other constraints are assumed: other columns may be null, rows may
be duplicated and foreign keys may be orphaned. IDs are `bigint`, or `decimal(19,0)` where `bigint`
is too small.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
WIDE_ID = DecimalType(19, 0)
INT = IntegerType()
REAL = DoubleType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
QUANTITY = DecimalType(18, 6)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "families": build_schema(family_id=ID, family_name=TEXT),
    "issues": build_schema(
        item_id=ID, main_item_id=ID, family_id=ID, weight_g=REAL, pack_size=INT
    ),
    "outlets": build_schema(
        outlet_id=ID, outlet_name=TEXT, is_locked=INT, max_families=INT
    ),
    "retail_ledger": build_schema(
        region_id=ID,
        outlet_id=ID,
        family_id=ID,
        item_id=ID,
        supply_ts=TIMESTAMP,
        received=QUANTITY,
        sold_signed=QUANTITY,
        retail_price=REAL,
        ready=INT,
        booked_ts=TIMESTAMP,
    ),
    "planned_supplies": build_schema(
        position_id=ID,
        annex_id=ID,
        contract_id=ID,
        retail=INT,
        item_id=ID,
        supply_ts=TIMESTAMP,
    ),
    "receipt_lines": build_schema(
        receipt_id=ID,
        retail=INT,
        receipt_ts=TIMESTAMP,
        receipt_type=INT,
        item_id=ID,
        qty_received=INT,
        qty_error=INT,
        weight_g=REAL,
    ),
    "manifests": build_schema(
        manifest_id=ID, channel_id=ID, channel_type=INT, form_ids=ArrayType(INT)
    ),
    "routes": build_schema(
        route_id=ID, route_name=TEXT, air_unload_id=ID, rail_unload_id=ID, wagon=TEXT
    ),
    "destinations": build_schema(
        destination_id=ID,
        destination_name=TEXT,
        route_id=ID,
        org_id=ID,
        sort_rules=ArrayType(build_schema(sort_type=INT, valid_until=TIMESTAMP)),
    ),
    "shipments": build_schema(
        shipment_id=ID,
        manifest_id=ID,
        channel_id=ID,
        channel_type=INT,
        destination_id=ID,
        trip_id=ID,
        retail=INT,
        sent_ts=TIMESTAMP,
        shipment_no=TEXT,
    ),
    "sack_lines": build_schema(sack_id=ID, shipment_id=ID, item_id=ID, qty=INT),
    "weight_checks": build_schema(
        check_line_id=ID,
        check_id=ID,
        sack_id=ID,
        checked_ts=TIMESTAMP,
        item_id=ID,
        qty=INT,
    ),
    "labour_norms": build_schema(
        norm_id=ID,
        sort_mode=TEXT,
        valid_from=TIMESTAMP,
        manifest_min=REAL,
        shipment_min=REAL,
        sack_min=REAL,
        pack_pick_min=REAL,
        loose_pick_min=REAL,
        page_min=REAL,
    ),
    "issue_costs": build_schema(item_id=ID, unit_cost=REAL, return_credit=REAL),
}

# Spark can't push `timestamp_ntz` filters down to Parquet row groups. A table may therefore be
# partitioned by the first day of the timestamp's month, using the column names below, so that
# period filters can prune partitions.
MONTH_PARTITION_COLUMNS = {
    "supply_ts": "supply_month",
    "receipt_ts": "receipt_month",
    "sent_ts": "sent_month",
    "checked_ts": "checked_month",
}


def widen_id_types(
    actual_schema: StructType, expected_schema: StructType
) -> StructType:
    """Return `expected_schema`, using `WIDE_ID` where an actual ID is a decimal of 19+ digits."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}

    def resolve_type(field: StructField) -> DataType:
        data_type = actual_types.get(field.name)
        is_wide = (
            isinstance(data_type, DecimalType)
            and data_type.precision >= WIDE_ID.precision
        )
        return WIDE_ID if field.dataType == ID and is_wide else field.dataType

    return build_schema(
        **{field.name: resolve_type(field) for field in expected_schema}
    )


def validate_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaError` on missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
