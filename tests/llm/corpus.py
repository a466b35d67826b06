"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "_cut _found _fields _hits _fit _chosen _digest _salt doc text_hash content start end spans "
    "digest row node root id label vector _document_id _rows text_id text_check facts _scores "
    "rare key mark"
).split()


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with internal columns and `output_cols`, each set to its name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*INTERNAL_COLUMN_NAMES, *output_cols]}
    )


def has_passthrough_columns(rows: list[dict]) -> bool:
    return all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def collect_dicts(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


@contextmanager
def columns_written() -> Iterator[list[list[str]]]:
    """Record the column names of every DataFrame written to Parquet."""
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        written_columns.append(writer._df.columns)
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield written_columns


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta re mi on el us ka do vi né"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )
