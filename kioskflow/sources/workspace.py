"""Scratch space on the cluster's shared storage.

Intermediate results are written under `spark.checkpoint.dir`, so they survive executor loss. Each
is deleted by `discard`, when its enclosing `ScratchScope` exits, or otherwise when the application
ends. Only directories written by this application are ever deleted.
"""

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kioskflow.sources.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PACKAGE_ARCHIVE = "kioskflow.zip"

# Write options for multi-megabyte rows, which Parquet would otherwise buffer 100 at a time.
LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**25),
    "parquet.enable.dictionary": "false",
}

_active_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch scope", default=None
)
_scratch_dir_by_df: WeakKeyDictionary[DataFrame, StoragePath] = WeakKeyDictionary()


class ScratchScope:
    """Context manager that deletes scratch data on exit, even if the block raises.

    It tracks this thread's `tabulate` and `materialize` calls within the block. DataFrames that
    depend on that data are invalid afterwards, so the block's result must itself be materialized
    and passed to `keep`. Scopes can be nested.
    """

    def __enter__(self) -> "ScratchScope":
        self.folders: list[StoragePath] = []
        self._outer = _active_scope.get()
        _active_scope.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _active_scope.set(self._outer)
        for scratch_dir in self.folders:
            scratch_dir.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Transfer ownership of `df` from this scope to the enclosing scope or the application."""
        scratch_dir = _scratch_dir_by_df[df]
        self.folders.remove(scratch_dir)
        _register_cleanup(scratch_dir, self._outer)
        return df


def _register_cleanup(scratch_dir: StoragePath, scope: ScratchScope | None) -> None:
    if scope is None:
        scratch_dir.remove_on_exit()
    else:
        scope.folders.append(scratch_dir)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where it defaults to a temporary directory that is deleted
    on exit.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kioskflow-")
        StoragePath(spark, checkpoint_dir).remove_on_exit()
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory that includes the application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/kioskflow/{prefix}-{app_id}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage.

    Use this for results that are reused by several downstream steps or must be stable across task
    retries, and to truncate lineage between iterations.
    """
    get_checkpoint_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    path = checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    _scratch_dir_by_df[checkpointed] = StoragePath(rows.sparkSession, path)
    _register_cleanup(_scratch_dir_by_df[checkpointed], _active_scope.get())
    return checkpointed


def tabulate(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table and clean up its shuffle files immediately.

    Use this for the side of a join that may be small. Spark knows the table's actual size at
    planning time, so it can choose a broadcast join before it starts shuffling the other side.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    scratch_dir = StoragePath(spark, path)
    try:
        with freeing_shuffles(spark):
            rows.write.options(**(options or {})).parquet(path)
    finally:
        _register_cleanup(scratch_dir, _active_scope.get())
    materialized = spark.read.schema(rows.schema).parquet(path)
    _scratch_dir_by_df[materialized] = scratch_dir
    return materialized


def materialize_until_exit(rows: DataFrame) -> DataFrame:
    """Like `tabulate`, but the result outlives any active `ScratchScope`."""
    token = _active_scope.set(None)
    try:
        return tabulate(rows)
    finally:
        _active_scope.reset(token)


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing `tabulate` or `materialize` results. Ignore other DataFrames."""
    for df in dfs:
        if scratch_dir := _scratch_dir_by_df.pop(df, None):
            scratch_dir.remove()


def get_materialized_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the files backing a `tabulate` result."""
    return _scratch_dir_by_df[df].size()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when a write finishes instead of at Spark's 30-minute periodic GC."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless `--py-files` has already done so."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        file.endswith(PACKAGE_ARCHIVE) for file in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    archive_dir = StoragePath(spark, new_scratch_path(spark, "package"))
    archive_dir.create(PACKAGE_ARCHIVE, buffer.getvalue())
    archive_dir.remove_on_exit()
    sc.addPyFile(f"{archive_dir.absolute()}/{PACKAGE_ARCHIVE}")
