"""Batch and streaming readers for the input tables."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kioskflow.sources.files import StoragePath
from kioskflow.sources.schemas import (
    MONTH_PARTITION_COLUMNS,
    SCHEMAS,
    validate_schema,
    widen_id_types,
)


class Tables:
    """Exposes the input tables as attributes. Each is loaded and validated on first access."""

    families: DataFrame
    issues: DataFrame
    outlets: DataFrame
    retail_ledger: DataFrame
    planned_supplies: DataFrame
    receipt_lines: DataFrame
    manifests: DataFrame
    routes: DataFrame
    destinations: DataFrame
    shipments: DataFrame
    sack_lines: DataFrame
    weight_checks: DataFrame
    labour_norms: DataFrame
    issue_costs: DataFrame

    # Optional precomputed `price` per title and region, to avoid deriving it from the ledger.
    prices: DataFrame | None = None

    def __init__(self, load: Callable[[str], DataFrame]) -> None:
        """Wrap any data source. `load` takes a table name and returns its DataFrame."""
        self._load = load

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Tables":
        """Load tables from files or directories named `<name>.parquet` in `data_dir`."""
        return cls(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Tables":
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden."""
        tables = Tables(
            lambda name: overrides[name] if name in overrides else getattr(self, name)
        )
        tables.prices = overrides.get("prices", self.prices)
        return tables

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"There is no input table called {name}")
        df = self._load(name)
        validate_schema(name, df.schema, widen_id_types(df.schema, SCHEMAS[name]))
        month_cols = (
            column
            for column in MONTH_PARTITION_COLUMNS.values()
            if column in df.columns
        )
        table = df.select(*SCHEMAS[name].names, *month_cols)
        setattr(self, name, table)
        return table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema.

    Spark would fill a missing column with nulls, so the stored schema is validated first.
    """
    path = f"{data_dir}/{name}.parquet"
    actual_schema = _stored_schema(spark, path, StoragePath(spark, path).modified())
    expected_schema = widen_id_types(actual_schema, SCHEMAS[name])
    validate_schema(name, actual_schema, expected_schema)
    return spark.read.schema(expected_schema).parquet(path)


@lru_cache(maxsize=256)
def _stored_schema(spark: SparkSession, path: str, modified: int | None) -> StructType:
    """Return the Parquet schema at `path`, cached because reading a footer triggers a Spark job.

    `modified` is part of the cache key, so the schema is reread when the path is modified.
    """
    return spark.read.parquet(path).schema


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory. A glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
