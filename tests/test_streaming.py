"""Test that streaming results are independent of batching, input order and interruptions."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product
from time import time
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from kioskflow.operators.retail.forecast import Forecast
from kioskflow.periods import history_window
from kioskflow.plans import dispatch_sql, forecast_sql, streams, streams_sql
from kioskflow.plans.defaults import RUN_DATE
from kioskflow.sources.layers import Journal
from kioskflow.sources.tables import Tables
from kioskflow.streaming.batches import SHUFFLE_PARTITIONS_KEY, STATE_PARTITIONS
from tests.messy_tables import generate_messy_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_tuples,
    run_sql,
    settings,
    stop_at_commit,
    write_tables,
)

# Each case: job, streaming source tables, reference SQL, number of table commits per batch.
STREAM_CASES = [
    (streams.stream_outlet_demand, ["retail_ledger"], streams_sql.CYCLE_DEMAND, 2),
    (
        streams.stream_family_prices,
        ["retail_ledger"],
        streams_sql.PRICES_WITH_HISTORY,
        1,
    ),
    (streams.stream_daily_picks, ["sack_lines"], streams_sql.DAILY_PICKS, 1),
    (
        streams.stream_manifest_paperwork,
        ["shipments"],
        streams_sql.PAPERWORK_WITH_SHIPMENTS,
        2,
    ),
    (streams.stream_issue_classes, ["receipt_lines"], dispatch_sql.ISSUE_CLASSES, 2),
    (
        streams.stream_check_matching,
        ["sack_lines", "weight_checks"],
        streams_sql.CHECK_MATCHES,
        2,
    ),
]


@pytest.mark.parametrize(
    ("job", "streamed", "statement", "commits"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_stream_recovers_from_mid_batch_interruption(
    spark, tmp_path, job, streamed, statement, commits
):
    rows = generate_messy_tables(seed=2)
    for name in streamed:
        random.Random(0).shuffle(rows[name])
    input_dir = tmp_path / "inputs"
    store = str(tmp_path / "store")
    data_dir = write_tables(
        input_dir, rows | {name: rows[name][0::3] for name in streamed}
    )
    assert_same_rows(job(spark, data_dir, store=store), run_sql(data_dir, statement))

    for name in streamed:
        append_parquet_file(input_dir, name, rows[name][1::3])
        append_parquet_file(input_dir, name, rows[name][2::3])
    with stop_at_commit(commits), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        job(spark, data_dir, store=store, files_per_batch=1)

    expected = run_sql(data_dir, statement)
    assert_same_rows(job(spark, data_dir, store=store, files_per_batch=1), expected)
    assert_same_rows(job(spark, data_dir, store=store), expected)


BATCHES, BATCH_ROWS = 20, 30


def generate_daily_batch(batch_id: int) -> dict[str, list[tuple]]:
    """Generate one day of input rows, keyed by table name.

    A third are late-arriving rows for the previous day's deliveries, manifest and sacks.
    """
    days = [batch_id - (i % 3 == 0) for i in range(BATCH_ROWS)]
    events = [
        (i, day, datetime(2024, 3, 16) + timedelta(day)) for i, day in enumerate(days)
    ]
    return {
        "retail_ledger": [
            (1, i // 3, 1, day, ts, 2, -(i % 4), 9, 1) for i, day, ts in events
        ],
        "shipments": [
            (100 * batch_id + i, day, 1, 1, 1, i, 0, ts, "1") for i, day, ts in events
        ],
        "sack_lines": [
            (10 * day + i // 3, 1, 1, i) for i, day, _ in events if day == batch_id
        ],
        "weight_checks": [
            (100 * batch_id + i, 1, 10 * day + i // 3, ts, 1, 5)
            for i, day, ts in events
            if day < batch_id
        ],
    }


@pytest.mark.parametrize(
    "stream", [0, 3, 5], ids=lambda index: STREAM_CASES[index][0].__name__
)
def test_rows_read_and_written_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, stream
):
    job, source_tables, reference_sql, _ = STREAM_CASES[stream]
    manifests = [(day, 1, 1, [1, 7]) for day in range(-1, BATCHES)]
    static_tables = {
        "manifests": manifests,
        "routes": [(1, "R")],
        "destinations": [(1, "P", 1, 1)],
    }
    data_dir = write_tables(
        tmp_path / "inputs", static_tables | generate_daily_batch(0)
    )
    for batch, name in product(range(1, BATCHES), source_tables):
        append_parquet_file(
            tmp_path / "inputs", name, generate_daily_batch(batch)[name]
        )
    for file in tmp_path.glob("inputs/*/part-*"):
        os.utime(file, (0, time() - 1000 + int(file.stem.removeprefix("part-"))))

    # Count every row in a scanned layer as read, although scans skip most pages of a large layer.
    rows_read = Counter()
    rows_written = Counter()
    batch_history = []
    add = Journal.add
    scan = Journal._scan
    compact = Journal.compact

    def spy_add(table, rows, batch):
        batch_history.append(batch)
        add(table, rows, batch)
        rows_written[batch] += table.layers()[-1].rows

    def spy_scan(table, layers):
        rows_read[batch_history[-1]] += sum(layer.rows for layer in layers)
        return scan(table, layers)

    def spy_compact(table):
        batch_history.append("afterwards")
        compact(table)
        assert len(table.layers()) == 1

    for name, method in (
        ("add", spy_add),
        ("_scan", spy_scan),
        ("compact", spy_compact),
    ):
        monkeypatch.setattr(Journal, name, method)

    result_df = job(spark, data_dir, store=str(tmp_path / "store"), files_per_batch=1)

    assert_same_rows(result_df, run_sql(data_dir, reference_sql))
    io_counts = {(rows_read[batch], rows_written[batch]) for batch in range(2, BATCHES)}
    assert len(io_counts) == 1 and all(
        0 < count <= 2 * BATCH_ROWS for count in io_counts.pop()
    )


def test_very_late_bookings_are_compacted_while_streaming(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("kioskflow.sources.layers.LAYERS_PER_COMPACTION", 3)
    ledger = generate_messy_tables(seed=3)["retail_ledger"]
    input_dir = tmp_path / "inputs"
    store = str(tmp_path / "store")
    for batch in range(9):
        append_parquet_file(input_dir, "retail_ledger", ledger[batch::9])
    scanned_layer_counts, scan = [], Journal._scan

    def spy_scan(table, layers):
        scanned_layer_counts.append(len(layers) * table.path.endswith("deliveries"))
        return scan(table, layers)

    monkeypatch.setattr(Journal, "_scan", spy_scan)

    # Four batches use eight commits plus one for compaction, so this interrupts the fifth batch.
    with stop_at_commit(11), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        streams.stream_outlet_demand(
            spark, str(input_dir), store=store, files_per_batch=1
        )
    totals_df = streams.stream_outlet_demand(
        spark, str(input_dir), store=store, files_per_batch=1
    )

    assert_same_rows(totals_df, run_sql(str(input_dir), streams_sql.CYCLE_DEMAND))
    assert max(scanned_layer_counts) <= 4


def test_late_bookings_apply_and_retract_sellout_uplift(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    store = str(tmp_path / "store")
    for received, sold_signed, expected_demand in [
        (10, -9, 9),
        (None, -1, 12),
        (0, 2, 8),
    ]:
        append_parquet_file(
            input_dir,
            "retail_ledger",
            [(1, 1, 1, 1, "2024-03-01", received, sold_signed, 5, 1)],
        )
        totals_df = streams.stream_outlet_demand(spark, str(input_dir), store=store)
        assert collect_tuples(totals_df, "deliveries", "demand") == [
            (1, expected_demand)
        ]


def test_small_state_store_ignores_session_shuffle_partitions(
    spark, messy_dir, tmp_path
):
    forbid_conf_changes = patch.object(spark.conf, "set", side_effect=AssertionError)
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "5000"}), forbid_conf_changes:
        streams.stream_family_prices(spark, messy_dir, store=str(tmp_path))
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "5000"
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == STATE_PARTITIONS


def test_forecast_accepts_streamed_prices(spark, messy_dir):
    tables = Tables.from_parquet(spark, messy_dir)
    window = history_window(RUN_DATE)
    tables.retail_ledger = window.select(tables.retail_ledger, "supply_ts").drop(
        "retail_price"
    )

    forecast = Forecast(
        tables, window, prices=streams.stream_family_prices(spark, messy_dir)
    )

    assert_same_rows(
        forecast.ranked(), run_sql(messy_dir, forecast_sql.RETAIL_FORECAST)
    )


def test_issue_class_is_inserted_updated_and_deleted(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    store = str(tmp_path / "store")
    write_tables(
        input_dir, {"families": [(1, None)], "issues": [(1, None, 1), (2, 1, 1)]}
    )
    for day, item_id, copies, expected in [
        ("2023-12-01", 1, 600, []),
        ("2024-02-01", 2, 100, [(700, False)]),
        ("2023-11-01", 1, 300, [(1000, True)]),
        ("2024-03-01", 2, -1000, []),
    ]:
        append_parquet_file(
            input_dir, "receipt_lines", [(1, None, day, 1, item_id, copies, 0, 80)]
        )
        classes_df = streams.stream_issue_classes(spark, str(input_dir), store=store)
        assert collect_tuples(classes_df, "qty", "large_run") == expected
