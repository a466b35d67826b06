"""Versioned Parquet tables that jobs update incrementally across runs.

Overwriting Parquet in place loses data if the job fails mid-write, and can't atomically record
which input batch was processed. Each write therefore goes to a new directory and is committed by a
small version file listing the directories that make up the table:

    <path>/data/write=<id>/<partition column>=<value>/*.parquet
    <path>/versions/<number>.json

Readers see either the old or the new version, unaffected partitions are not rewritten, and writes
never delete files. Concurrent writers are not supported. Updating a row rewrites its partition, so
tables that grow with input volume and are updated in small batches use `layers` instead.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from kioskflow.operators.joins import lookup
from kioskflow.sources.files import StoragePath
from kioskflow.sources.schemas import validate_schema, widen_id_types
from kioskflow.sources.versions import VersionLog, create_empty_df
from kioskflow.sources.workspace import materialize, tabulate

UNPARTITIONED = ""

# Directories created by this application, keyed by table path. Only these are ever deleted.
_owned_dirs: dict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    last_batch: int | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    schema: str | None = None
    partition_by: str | None = None


class StoredTable:
    """A versioned table at `path` with a declared schema. It is empty until the first write.

    `partition_by` names a low-cardinality date or integer column. Writes with a `batch` ID are
    idempotent: they are skipped if that batch or a later one is already committed, so a job can
    safely retry its last step after a restart. The first write determines the ID column types.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._versions = VersionLog(spark, self.path)
        self.schema = self._versions.schema_as_written(schema)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open the existing table at `path` using its stored schema."""
        version = _TableVersion(**VersionLog(spark, path).latest())
        if version.schema is None:
            raise FileNotFoundError(f"No table is stored at {path}")
        return cls(spark, path, version.schema, version.partition_by)

    def exists(self) -> bool:
        return self._current().number > 0

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later writes."""
        dirs = self._current().folders
        selected = dirs if partitions is None else {str(value) for value in partitions}
        paths = [
            f"{self.path}/{subdir}"
            for value in selected
            for subdir in dirs.get(value, [])
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def partitions(self) -> set[str]:
        """Return the partition values written so far as strings, including empty partitions."""
        return set(self._current().folders)

    def partitions_of(self, rows: DataFrame) -> list[str] | None:
        """Return the distinct partition values in `rows`, or None if the table is unpartitioned."""
        if self.partition_by is None:
            return None
        values = rows.select(F.col(self.partition_by).cast("string")).distinct()
        return [value for (value,) in values.collect()]

    def last_batch(self) -> int | None:
        return self._current().last_batch

    def has_batch(self, batch: int | None) -> bool:
        last_batch = self.last_batch()
        return batch is not None and last_batch is not None and batch <= last_batch

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object] | None = None,
        batch: int | None = None,
    ) -> None:
        """Overwrite the given partitions (default: the whole table) with `rows`."""
        if not self.has_batch(batch):
            self._swap(self._rebalanced(rows), partitions, batch)

    def append(self, rows: DataFrame, batch: int | None = None) -> list[str]:
        """Append `rows` without rewriting existing data and return the affected partitions."""
        if self.has_batch(batch):
            return []
        version = self._current()
        new_dirs = self._write(self._rebalanced(rows))
        updated = {
            value: version.folders.get(value, []) + dirs
            for value, dirs in new_dirs.items()
        }
        self._commit(version, version.folders | updated, batch)
        return list(updated)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        batch: int | None = None,
        keep: Column | None = None,
    ) -> None:
        """Upsert `changes`, matching on `keys` with null-safe equality.

        A change for which `keep` is false or null is treated as a delete.
        """
        keep = F.lit(True) if keep is None else keep
        if not self.partitions():
            self.replace(changes.where(keep), batch=batch)
        elif not self.has_batch(batch):
            changes = tabulate(changes)
            partitions = self.partitions_of(changes)
            unchanged = lookup(
                self.read(partitions), changes, keys, "anti", match_nulls=True
            )
            upserts = changes.where(keep).select(*self.schema.names)
            self.replace(unchanged.unionByName(upserts), partitions, batch)

    def accumulate(
        self,
        deltas: DataFrame,
        keys: Sequence[str],
        aggregate: Callable[[GroupedData], DataFrame],
        batch: int,
    ) -> None:
        """Merge `deltas`, one row per key, into the stored aggregates.

        `aggregate` combines each key's stored row and delta into its new row. The partition column
        must be the first key, so that a single range shuffle both co-locates matching rows and
        clusters them for the write.
        """
        if not self.partitions():
            self.replace(aggregate(deltas.groupBy(*keys)), batch=batch)
        elif not self.has_batch(batch):
            deltas = materialize(deltas)
            partitions = self.partitions_of(deltas)
            combined = self.read(partitions).select(*deltas.columns).unionByName(deltas)
            self._swap(
                aggregate(combined.repartitionByRange(*keys).groupBy(*keys)),
                partitions,
                batch,
            )

    def live_folders(self) -> list[str]:
        """List the current version's directories. Retention may delete any others in `data`."""
        partition_dirs = self._current().folders.values()
        return sorted(
            f"{self.path}/{subdir}" for dirs in partition_dirs for subdir in dirs
        )

    def free_replaced(self) -> None:
        """Delete this application's unreferenced directories, including partial writes.

        This invalidates readers of earlier versions. Other applications' directories are retained.
        """
        live_dirs = self.live_folders()
        retained_dirs = {
            *live_dirs,
            *(directory.rpartition("/")[0] for directory in live_dirs),
        }
        for directory in _owned_dirs[self.path] - retained_dirs:
            StoragePath(self.spark, directory).remove()
        _owned_dirs[self.path] &= retained_dirs

    def _current(self) -> _TableVersion:
        return _TableVersion(**self._versions.latest())

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return (
            rows
            if self.partition_by is None
            else rows.hint("rebalance", self.partition_by)
        )

    def _swap(
        self, rows: DataFrame, partitions: Iterable[object] | None, batch: int | None
    ) -> None:
        version = self._current()
        dirs = self._write(rows)
        if partitions is not None:
            cleared_partitions = {str(value): [] for value in partitions}
            if unexpected := sorted(dirs.keys() - cleared_partitions.keys()):
                raise ValueError(
                    f"Rows belong in partitions that are not being replaced: {unexpected}"
                )
            dirs = version.folders | cleared_partitions | dirs
        self._commit(version, dirs, batch)

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        """Write `rows` without committing them and return each partition's new directory."""
        if not self.exists():
            self.schema = widen_id_types(rows.schema, self.schema)
        validate_schema(self.path, rows.schema, self.schema)
        rows = rows.select(*self.schema.names)
        write_dir = f"data/write={uuid.uuid4()}"
        output_path = f"{self.path}/{write_dir}"
        _owned_dirs[self.path].add(output_path)
        if self.partition_by is None:
            rows.write.parquet(output_path)
            return {UNPARTITIONED: [write_dir]}
        rows.write.partitionBy(self.partition_by).parquet(output_path)
        dir_names = StoragePath(self.spark, output_path).names()
        _owned_dirs[self.path].update(f"{output_path}/{name}" for name in dir_names)
        return {name.partition("=")[2]: [f"{write_dir}/{name}"] for name in dir_names}

    def _commit(
        self, previous: _TableVersion, dirs: dict[str, list[str]], batch: int | None
    ) -> None:
        last_batch = previous.last_batch if batch is None else batch
        metadata = self.schema.toDDL(), self.partition_by
        self._versions.commit(
            asdict(_TableVersion(previous.number + 1, last_batch, dirs, *metadata))
        )
