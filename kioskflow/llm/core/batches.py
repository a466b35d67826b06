"""Helpers for running NumPy and Arrow code on bounded-size chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kioskflow.sources.workspace import ship_package

CHUNK_BYTES = 2**20

# Transferring a batch to Python takes about four times its size in memory, all of it off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

# One Arrow array, NumPy array or list for each field of a schema.
Columns = Sequence[Any]


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(rows: DataFrame, suffix: str) -> str:
    """Return a temporary column name ending in `suffix` that is not already used in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{suffix}"
    while name in existing_names:
        name = f"_{name}"
    return name


def chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about `size` text bytes or list elements each. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    row_sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], size_column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows by the `chunk_slices` of `size_column`. Chunks may span several input batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        chunks = [
            combined[row_slice]
            for row_slice in chunk_slices(combined[size_column], size)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def split_into_batches(*columns: np.ndarray, rows: int = 2**14) -> Iterator[Columns]:
    """Split equal-length columns into batches of at most `rows` rows."""
    for start in range(0, len(columns[0]), rows):
        yield [column[start : start + rows] for column in columns]


def apply_arrow_udf(
    rows: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `inputs` as Arrow arrays, returning a struct column with the given `schema`.

    Only the input columns are sent to Python. They are chunked by the size of the first one.
    """
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_slices(batch.field(0), chunk_size):
                yield _to_record_batch(
                    func(*batch[row_slice].flatten()), arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # Mark the UDF as nondeterministic so that Spark doesn't re-evaluate it to filter on its result.
    return F.arrow_udf(process_batches, schema).asNondeterministic()(input_struct)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_column = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_column, struct)
    fields = rows.schema[temp_column].dataType.names
    return rows.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def map_batches(
    rows: DataFrame,
    produce: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `produce` to each partition's Arrow batches, returning rows with the given `schema`."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in produce(batches):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, schema)


def map_chunks(
    rows: DataFrame,
    size_column: str,
    produce: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `produce` to chunks sized by `size_column`, returning rows with the given `schema`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in chunk_slices(batch[size_column], chunk_size):
                yield produce(batch[row_slice])

    return map_batches(rows, process_batches, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    produce: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by integer `keys` and apply `produce` to batches of complete groups.

    `produce` receives a batch and its group offsets. The caller must bound the size of each group.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for input_batch in batches:
            batch = (
                input_batch
                if pending_group is None
                else pa.concat_batches([pending_group, input_batch])
            )
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            offsets = np.append(0, np.flatnonzero(key_changed) + 1)
            if len(offsets) > 1:
                yield from produce(batch[: offsets[-1]], offsets)
            pending_group = batch[offsets[-1] :]
        if pending_group is not None:
            yield from produce(pending_group, np.array([0, len(pending_group)]))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_batches, schema
    )


def to_matrix(lists: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().astype(dtype).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * width, matrix.ravel())


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
