import re
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from kioskflow.plans.audits import ledger_validated_load
from kioskflow.plans.registry import JOBS
from kioskflow.sources.catalog import read_published
from kioskflow.sources.normalised import load_normalised_tables
from kioskflow.sources.schemas import SCHEMAS, SchemaError
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import get_checkpoint_dir, tabulate
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_tuples,
    write_tables,
)

NOON = datetime(2024, 5, 1, 12)


def test_load_fails_on_missing_column(spark, tmp_path):
    ledger = create_arrow_table(SCHEMAS["retail_ledger"], [(1, 2, 3)]).drop_columns(
        "ready"
    )
    pq.write_table(ledger, tmp_path / "retail_ledger.parquet")
    with pytest.raises(SchemaError, match="retail_ledger: ready is missing"):
        ledger_validated_load(spark, str(tmp_path))


def test_catalog_tables_are_validated_and_projected_to_schema(spark):
    spark.sql("CREATE DATABASE inputs")
    families = create_df(
        spark, "note string, family_name string, family_id long", [("x", "Mag", 1)]
    )
    families.write.saveAsTable("inputs.families")
    families.write.saveAsTable("inputs.outlets")

    tables = Tables.from_catalog(spark, "inputs")

    assert_same_rows(tables.families, [(1, "Mag")])
    with pytest.raises(SchemaError, match="outlet_id is missing"):
        tables.outlets.count()


NORMALISED_INPUTS = {
    "item_family": ("family_id decimal(19,0), short_name string", [(1, "Mag")]),
    "item": ("issues", [(1, None, 1, 80, 10)]),
    "outlet": (
        "outlet_id int, name string, locked boolean, max_families int",
        [(1, "A", True, 9)],
    ),
    "sales": (
        SCHEMAS["retail_ledger"][:-1].simpleString(),
        [(1, 1, 1, 1, NOON, 5, -4, 9.5, 1)],
    ),
    "contract": ("contract_id long, retail int", [(3, 1)]),
    "contract_annex": ("annex_id long, contract_id long", [(2, 3)]),
    "contract_position": ("position_id long, annex_id long", [(1, 2)]),
    "planned_supply": (
        "position_id long, item_id long, supply_ts timestamp_ntz",
        [(1, 1, NOON), (8, 1, NOON)],
    ),
    "receipt": (
        "receipt_id long, retail int, receipt_ts timestamp_ntz, receipt_type int",
        [(1, 0, NOON, 2)],
    ),
    "receipt_line": (
        "receipt_id long, item_id long, qty_received int, qty_error int, weight_g double",
        [(1, 1, 50, -1, 80), (8, 1, 50, 0, 80)],
    ),
    "channel": (
        "channel_id long, channel_type int, name string",
        [(1, 6, "own"), (2, None, "?")],
    ),
    "channel_form": ("channel_type int, form_id int", [(6, 7), (6, 7), (None, 1)]),
    "manifest": ("manifest_id long, channel_id long", [(1, 1), (2, 2), (3, 8)]),
    "trip": ("trip_id long, name string", [(1, "morning")]),
    "route": (
        "route_id long, name string, air_unload_id long, rail_unload_id long, wagon string",
        [(1, "R", 2, 3, "7")],
    ),
    "destination": (
        "destination_id long, name string, route_id long, org_id long",
        [(1, "P", 1, 4), (2, "Q", 1, 8)],
    ),
    "retail_sort_rule": (
        "org_id long, sort_type int, valid_until timestamp_ntz",
        [(4, 3, NOON)],
    ),
    "shipment": (
        """shipment_id long, manifest_id long, channel_id long, destination_id long, trip_id long,
        retail int, sent_ts timestamp_ntz, number string""",
        [(1, 1, 1, 1, 1, 0, NOON, "1/L"), (2, 1, 8, 1, 8, 0, NOON, "2")],
    ),
    "sack": ("sack_id long, shipment_id long", [(5, 1)]),
    "sack_line": ("sack_id long, item_id long, qty int", [(5, 1, 25), (8, 1, 25)]),
    "weight_check": (
        "check_id long, sack_id long, checked_ts timestamp_ntz",
        [(2, 5, NOON)],
    ),
    "weight_check_line": (
        "check_line_id long, check_id long, item_id long, qty int",
        [(1, 2, 1, 24), (2, 8, 1, 24)],
    ),
    "labour_norms": ("labour_norms", [(1, "линия", NOON)]),
    "issue_costs": ("issue_costs", [(1, 5, 2)]),
}

EXPECTED_TABLES = {
    "families": [(1, "Mag")],
    "issues": [(1, None, 1, 80, 10)],
    "outlets": [(1, "A", 1, 9)],
    "retail_ledger": [(1, 1, 1, 1, NOON, 5, -4, 9.5, 1, None)],
    "planned_supplies": [(1, 2, 3, 1, 1, NOON), (8, None, None, None, 1, NOON)],
    "receipt_lines": [(1, 0, NOON, 2, 1, 50, -1, 80)],
    "manifests": [(1, 1, 6, [7, 7]), (2, 2, None, None), (3, None, None, None)],
    "routes": [(1, "R", 2, 3, "7")],
    "destinations": [(1, "P", 1, 4, [(3, NOON)]), (2, "Q", 1, 8, None)],
    "shipments": [
        (1, 1, 1, 6, 1, 1, 0, NOON, "1/L"),
        (2, 1, 8, None, 1, None, 0, NOON, "2"),
    ],
    "sack_lines": [(5, 1, 1, 25)],
    "weight_checks": [(1, 2, 5, NOON, 1, 24)],
    "labour_norms": [(1, "линия", NOON)],
    "issue_costs": [(1, 5, 2)],
}


@pytest.mark.parametrize("name", SCHEMAS)
def test_normalised_sources_are_denormalised_on_load(spark, name):
    tables = load_normalised_tables(
        lambda source: create_df(spark, *NORMALISED_INPUTS[source])
    )
    assert_same_rows(
        getattr(tables, name), create_arrow_table(SCHEMAS[name], EXPECTED_TABLES[name])
    )


def test_schema_error_reports_missing_source_column(spark):
    tables = load_normalised_tables(
        lambda source: create_df(spark, *NORMALISED_INPUTS[source]).drop("shipment_id")
    )
    with pytest.raises(SchemaError, match="sack: shipment_id is missing"):
        tables.sack_lines.count()


def test_both_reports_run_on_normalised_catalog_tables(spark, tmp_path):
    spark.sql("CREATE DATABASE operational")
    for name, (schema, rows) in NORMALISED_INPUTS.items():
        create_df(spark, schema, rows).write.saveAsTable(f"operational.{name}")

    totals_df = JOBS["report_control_totals"](
        spark,
        "normalised:catalog:operational",
        run_date=date(2024, 8, 20),
        store=str(tmp_path),
    )

    # The only outlet is locked. The only line is 25 copies of 80 g, in packs of ten.
    totals = {
        (report, measure): total
        for report, _, measure, total in collect_tuples(totals_df)
    }
    assert {report for report, _ in totals} == {"dispatch"} and len(totals) == 13
    measures = "packs", "loose_copies", "weight_kg", "checked_qty"
    assert [totals["dispatch", name] for name in measures] == [2, 5, 2, 24]
    assert read_published(spark, "dispatch_report", str(tmp_path)).count() == 1


def test_nineteen_digit_keys_keep_full_precision(spark, tmp_path, everything_hot):
    """These IDs would collide as doubles. IDs that fit in a long may also be stored as longs."""
    max_id = 10**19 - 1
    outlets = [max_id, max_id - 1, -max_id]
    wide_key_inputs = NORMALISED_INPUTS | {
        "outlet": (
            NORMALISED_INPUTS["outlet"][0],
            [(outlet, "A", False, 9) for outlet in outlets],
        ),
        "sales": (
            NORMALISED_INPUTS["sales"][0],
            [(1, n, 1, 1, NOON, 5, -4, 9, 1) for n in outlets] * 6,
        ),
        "sack": (
            NORMALISED_INPUTS["sack"][0],
            [(max_id, max_id), (max_id - 1, max_id - 1)],
        ),
        "sack_line": (
            NORMALISED_INPUTS["sack_line"][0],
            [(max_id, 1, 25)] * 6 + [(max_id - 1, 1, 7)],
        ),
        "shipment": (
            NORMALISED_INPUTS["shipment"][0],
            [
                (max_id - n, 1, 1, 1, 1, 0, NOON if n in (0, 1, 9) else None, "1")
                for n in range(10)
            ],
        ),
    }
    for name, (schema, rows) in wide_key_inputs.items():
        widened_schema = re.sub(
            r"(outlet|sack|shipment)_id([ :])\w+", r"\1_id\2decimal(19,0)", schema
        )
        create_df(spark, widened_schema, rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    output_options = {"table": "wide_keys", "store": str(tmp_path)}
    result = JOBS["reports_by_key"](
        spark, f"normalised:{tmp_path}", run_date=date(2024, 8, 20), **output_options
    )

    ranks = collect_tuples(
        result.where("report = 'forecast'"), "outlet_id", "outlet_rank"
    )
    assert sorted(ranks) == [(-max_id, 1), (max_id - 1, 2), (max_id, 3)]
    dispatch_rows = collect_tuples(
        result.where("report = 'dispatch'"), "shipment_id", "packs", "loose_copies"
    )
    assert sorted(dispatch_rows) == [(max_id - 1, 0, 7), (max_id, 12, 30)]
    assert dict(spark.table("wide_keys").dtypes)["outlet_id"] == "decimal(19,0)"


def test_jobs_read_catalog_tables_and_normalised_directories(spark, tmp_path):
    sales = create_df(spark, *NORMALISED_INPUTS["sales"])
    sales.write.parquet(f"{tmp_path}/sales.parquet")
    spark.sql("CREATE DATABASE joined")
    create_df(
        spark, "retail_ledger", EXPECTED_TABLES["retail_ledger"]
    ).write.saveAsTable("joined.retail_ledger")
    for source in ("catalog:joined", f"normalised:{tmp_path}"):
        assert_same_rows(JOBS["family_prices"](spark, source), [(1, 1, 9.5)])


def test_forecast_reads_validated_ledger_and_stored_prices(spark, tmp_path):
    valid_row = (1, 1, 1, 1, "2024-10-01", 9, -7, 10, 1)
    null_key_row = (1, 1, 1, None, "2024-10-01", 9, -5, 30, 1)
    inputs = {
        "families": [(1, "Mag")],
        "outlets": [(1, "A")],
        "retail_ledger": [valid_row, null_key_row],
    }
    data_dir = write_tables(tmp_path / "inputs", inputs)
    JOBS["ledger_validated_load"](spark, data_dir, store=f"{tmp_path}/ledger")
    JOBS["stream_family_prices"](spark, data_dir, store=f"{tmp_path}/prices")

    source = f"{data_dir},ledger={tmp_path}/ledger,prices={tmp_path}/prices"

    assert collect_tuples(JOBS["retail_forecast"](spark, source), "sold", "price") == [
        (7, 30)
    ]
    with pytest.raises(FileNotFoundError):
        JOBS["family_prices"](spark, f"{data_dir},ledger={tmp_path}/mistyped")


def make_session_stub(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_session_stub("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_stub(master, None))


def test_local_mode_creates_default_checkpoint_dir():
    session = make_session_stub("local[4]", None)
    checkpoint_dir = get_checkpoint_dir(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = tabulate(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )
