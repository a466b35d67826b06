"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    StructType,
    TimestampNTZType,
)

from kioskflow.sources.files import StoragePath
from kioskflow.sources.schemas import SCHEMAS
from kioskflow.sources.tables import Tables
from kioskflow.sources.workspace import get_checkpoint_dir

Row = tuple | Mapping[str, object]


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, TimestampNTZType) and isinstance(value, str):
        return datetime.fromisoformat(value)
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    return float(value) if isinstance(data_type, DoubleType) else value


def create_arrow_table(schema: StructType, rows: Iterable[Row]) -> pa.Table:
    """Build a table from tuples or dicts, null-filling missing columns and parsing timestamps."""
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    typed_records = [
        {f.name: _coerce_value(row.get(f.name), f.dataType) for f in schema}
        for row in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame. `schema` is either an input table name or a DDL string."""
    resolved_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        create_arrow_table(resolved_schema, rows), resolved_schema
    )


def create_tables(spark: SparkSession, **rows: Iterable[Row]) -> Tables:
    """Create input tables from the given rows. Unspecified tables are empty."""
    return Tables(lambda name: create_df(spark, name, rows.get(name, [])))


def write_tables(data_dir: Path, rows: Mapping[str, Iterable[Row]]) -> str:
    """Write each input table as a directory with one initial Parquet file."""
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, rows.get(name, []))
    return str(data_dir)


def append_parquet_file(data_dir: Path, name: str, rows: Iterable[Row]) -> None:
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(SCHEMAS[name], rows),
        table_dir / f"part-{part_number}.parquet",
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as plan:
        rows.explain(mode=mode)
    return plan.getvalue()


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return this application's scratch tables and checkpoints in the shared directory."""
    shared_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    table_paths = shared_dir.glob(
        f"kioskflow/scratch-{spark.sparkContext.applicationId}-*"
    )
    return {*table_paths, *checkpoint_dir.glob("rdd-*")}


def _sort_key(row: Sequence) -> tuple:
    exact_key = [
        (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return exact_key, [
        float(f"{v:.7g}") if abs(v) > 1e-9 else 0 for v in row if isinstance(v, float)
    ]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | list[tuple],
    expected: DataFrame | pa.Table | list[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert rows match in any order, including duplicates. Floats may differ by `tolerance`."""
    actual, expected = (
        r if isinstance(r, list) else collect_tuples(r) for r in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plan of every collect, count, isEmpty, checkpoint and Parquet write."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(instance, *args, **kwargs):
            plans.append(
                get_query_plan(
                    instance if isinstance(instance, DataFrame) else instance._df
                )
            )
            return action(instance, *args, **kwargs)

        return wrapper

    actions = [
        (df_class, name) for name in ("collect", "count", "isEmpty", "checkpoint")
    ]
    with ExitStack() as patches:
        for cls, name in [*actions, (DataFrameWriter, "parquet")]:
            patches.enter_context(
                patch.object(cls, name, with_plan_capture(getattr(cls, name)))
            )
        yield plans


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Interrupt a job at its `number`th commit, after writing the files but before committing."""
    original_create_text = StoragePath.create_text
    commit_counter = count(1)

    def create_text_or_fail(directory: StoragePath, name: str, text: str) -> None:
        if next(commit_counter) == number:
            raise InterruptedError
        original_create_text(directory, name, text)

    with patch.object(StoragePath, "create_text", create_text_or_fail):
        yield


# Makes Spark plan a few thousand rows like terabytes: shuffle joins, skew handling, no coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
