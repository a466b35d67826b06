"""Publish results as named tables for the current and later Spark applications."""

from pyspark.sql import DataFrame, SparkSession

from kioskflow.sources.files import StoragePath
from kioskflow.sources.stored import StoredTable

PUBLISHED_MARKER = "Published by kioskflow"


def publish(
    rows: DataFrame, name: str, folder: str | None = None, batch: int | None = None
) -> DataFrame:
    """Publish `rows` as the table `name` and return the table's current contents.

    The rows become the current version of a stored table under `folder`, which defaults to a
    directory in the Spark warehouse. Data is written before the version is committed, so readers
    never see a missing or partial result, and a failed run leaves the previous version intact.

    Any application can read the table with `read_published`. It is also exposed to SQL as a
    catalog view, which every session resolves on each query. An unrelated catalog object with the
    same name is never overwritten. If `batch` is given, the rows are published only if it is later
    than the last published batch.
    """
    spark = rows.sparkSession
    if _is_published(spark, name) and spark.table(name).dtypes != rows.dtypes:
        raise ValueError(f"The table {name} was published with other columns")
    table = StoredTable(
        spark, _path(spark, name, folder), rows.schema.toNullable().toDDL()
    )
    table.replace(rows, batch=batch)
    _show_as(name, table)
    return table.read()


def open_published_table(
    spark: SparkSession, name: str, folder: str | None = None
) -> StoredTable:
    return StoredTable.open(spark, _path(spark, name, folder))


def read_published(
    spark: SparkSession, name: str, folder: str | None = None
) -> DataFrame:
    """Read the latest version of `name` under `folder`, whichever application published it."""
    return open_published_table(spark, name, folder).read()


def free_replaced(spark: SparkSession, name: str, folder: str | None = None) -> None:
    """Delete the superseded and uncommitted data that this application wrote for `name`."""
    table = open_published_table(spark, name, folder)
    # An interrupted publish may have left the view pointing at an older version.
    _show_as(name, table)
    table.free_replaced()


def _is_published(spark: SparkSession, name: str) -> bool:
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).description != PUBLISHED_MARKER:
        raise ValueError(
            f"The name {name} is taken by a table that was not published from here"
        )
    return exists


def _show_as(name: str, table: StoredTable) -> None:
    spark, (data_path,) = table.spark, table.live_folders()
    view = ".".join(map(_quote_identifier, name.split(".")))
    exists = _is_published(spark, name)
    command = (
        f"ALTER VIEW {view}"
        if exists
        else f"CREATE VIEW {view} COMMENT '{PUBLISHED_MARKER}'"
    )
    spark.sql(
        f"{command} AS SELECT * FROM parquet.{_quote_identifier(StoragePath(spark, data_path).absolute())}"
    )


def _path(spark: SparkSession, name: str, folder: str | None) -> str:
    return (
        f"{folder or spark.conf.get('spark.sql.warehouse.dir') + '/published'}/{name}"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
