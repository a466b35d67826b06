"""Log-structured tables whose ingestion cost scales roughly with batch size, not table size.

A batch never rewrites existing data. Its rows form a new *layer*, and layers are merged on read.
Layers are sorted by a numeric clustering key, `place`, which is equal for equal keys and close for
keys that tend to arrive together, such as sequential ids. A lookup reads only the layers and
Parquet pages that overlap the batch's clustering key ranges. `compact` merges small layers to keep
the layer count logarithmic in the table size.

As with `StoredTable`, writes are committed through a version file, and nothing is ever deleted.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kioskflow.functions.numbers import as_long
from kioskflow.operators.joins import lookup
from kioskflow.sources.schemas import validate_schema, widen_id_types
from kioskflow.sources.versions import VersionLog, create_empty_df

PLACE, BATCH = "_place", "_batch"

# Data skipping limits: clustering key ranges per scan, and rows per Parquet page.
MAX_RANGES = 64
PAGE_ROWS = 4096

# Ranges are built from the min and max clustering key in each of about 2 ** INTERVAL_BITS buckets.
INTERVAL_BITS = 12

LAYERS_PER_COMPACTION = 8

# Non-overlapping layers add no scan cost to a batch, but every version file still lists them.
MAX_LAYERS = 64


@dataclass(frozen=True)
class Layer:
    """Metadata for one stored batch, or for several compacted batches ending with `batch`."""

    folder: str
    batch: int
    rows: int
    low: int | None
    high: int | None
    note: object = None


class Journal:
    """A table that retains every appended row. The clustering key `place` must never be null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        place: Column,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._place = as_long(place)
        self._versions = VersionLog(spark, self.path)
        self.schema = self._versions.schema_as_written(schema)
        self._last_opened = 0

    def layers(self) -> list[Layer]:
        return self._state()[1]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._merged(self.layers())

    def added_by(self, batch: int) -> DataFrame:
        """Return the rows added by `batch`, which must not have been compacted yet."""
        return self._merged([layer for layer in self.layers() if layer.batch == batch])

    def matching(self, rows: DataFrame, before: int) -> DataFrame:
        """Return stored rows that match the keys in `rows`, from batches earlier than `before`."""
        candidates = self._near(rows, before)
        if candidates is None:
            return create_empty_df(self.spark, widen_id_types(rows.schema, self.schema))
        join_keys = [key for key in self.keys if key in rows.columns]
        keys_df = rows.select(*join_keys).distinct()
        return self._fold(
            lookup(
                candidates,
                keys_df,
                join_keys,
                "semi",
                hot_in=self._if_repeated(candidates),
            )
        )

    def add(self, rows: DataFrame, batch: int) -> None:
        """Append a batch, unless it or a later batch has already been committed."""
        layers = self.layers()
        if not layers or layers[-1].batch < batch:
            self.restate(rows, batch)

    def restate(self, rows: DataFrame, batch: int, note: object = None) -> None:
        """Replace `batch` and all later batches with `rows`. They must not be compacted yet."""
        version_number, layers = self._state()
        new_layer = self._write(rows, batch, note)
        self._commit(
            version_number,
            [*(layer for layer in layers if layer.batch < batch), new_layer],
        )

    def rewind(self, batch: int) -> None:
        """Roll back `batch` and all later batches. They must not be compacted yet."""
        version_number, layers = self._state()
        if layers and layers[-1].batch >= batch:
            self._commit(
                version_number, [layer for layer in layers if layer.batch < batch]
            )

    def compact(self, before: float = math.inf) -> None:
        """Merge the latest layers if there are enough and the oldest is no larger than the rest.

        Only batches earlier than `before` are compacted, so that batch can still be replayed.
        """
        version_number, all_layers = self._state()
        layers = [layer for layer in all_layers if layer.batch < before]
        for start in range(len(layers) - LAYERS_PER_COMPACTION + 1):
            if layers[start].rows <= sum(layer.rows for layer in layers[start + 1 :]):
                rows = self._merged(layers[start:]).repartitionByRange(
                    self._place, *self.keys
                )
                compacted = self._write(rows, layers[-1].batch)
                self._commit(
                    version_number,
                    [*layers[:start], compacted, *all_layers[len(layers) :]],
                )
                return

    def is_crowded(self) -> bool:
        """Return whether there are too many layers or late rows made the last lookup scan many."""
        return (
            self._last_opened >= LAYERS_PER_COMPACTION
            or len(self.layers()) >= MAX_LAYERS
        )

    def live_folders(self) -> list[str]:
        """Return the current version's folders. A retention policy may delete others in `data`."""
        return [f"{self.path}/{layer.folder}" for layer in self.layers()]

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema]).add(PLACE, "long").add(BATCH, "long")

    def _fold(self, stored_df: DataFrame) -> DataFrame:
        """Merge rows scanned from multiple layers into the table's logical rows."""
        return stored_df.select(*self.schema.names)

    def _if_repeated(self, stored_df: DataFrame) -> DataFrame | None:
        """Return the rows to check for hot keys, or None if keys are unique within a layer."""
        return stored_df

    def _merged(self, layers: Sequence[Layer]) -> DataFrame:
        stored_df = self._scan(layers)
        return (
            self._fold(stored_df)
            if len(layers) > 1
            else stored_df.select(*self.schema.names)
        )

    def _scan(self, layers: Sequence[Layer]) -> DataFrame:
        folders = [f"{self.path}/{layer.folder}" for layer in layers if layer.rows]
        if not folders:
            return create_empty_df(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(*folders)

    def _near(self, rows: DataFrame, before: int) -> DataFrame | None:
        prior_layers = [
            layer for layer in self.layers() if layer.batch < before and layer.rows
        ]
        ranges = (
            _compute_covering_ranges(rows.select(self._place.alias(PLACE)))
            if prior_layers
            else []
        )
        overlapping = [
            layer
            for layer in prior_layers
            if any(low <= layer.high and layer.low <= high for low, high in ranges)
        ]
        self._last_opened = len(overlapping)
        return (
            self._scan(overlapping).where(_build_range_filter(ranges))
            if overlapping
            else None
        )

    def _write(self, rows: DataFrame, batch: int, note: object = None) -> Layer:
        if not self.layers():
            self.schema = widen_id_types(rows.schema, self.schema)
        validate_schema(self.path, rows.schema, self.schema)
        folder = f"data/{uuid.uuid4()}"
        layer_path = f"{self.path}/{folder}"
        metadata_cols = self._place.alias(PLACE), F.lit(batch).cast("long").alias(BATCH)
        sorted_df = rows.select(
            *self.schema.names, *metadata_cols
        ).sortWithinPartitions(PLACE)
        sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            layer_path
        )
        written_df = self.spark.read.schema(self._stored_schema).parquet(layer_path)
        stats = written_df.agg(F.count("*"), F.min(PLACE), F.max(PLACE)).first()
        return Layer(folder, batch, *stats, note)

    def _state(self) -> tuple[int, list[Layer]]:
        version = self._versions.latest()
        return version.get("number", 0), [
            Layer(**layer) for layer in version.get("layers", [])
        ]

    def _commit(self, previous_version: int, layers: Sequence[Layer]) -> None:
        metadata = {"layers": list(map(asdict, layers)), "schema": self.schema.toDDL()}
        self._versions.commit({"number": previous_version + 1, **metadata})


class SummedTable(Journal):
    """A table that sums all non-key columns per key. Keys must be unique within a batch."""

    def _fold(self, stored_df: DataFrame) -> DataFrame:
        measures = (field for field in self.schema if field.name not in self.keys)
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
        return stored_df.groupBy(*self.keys).agg(*sums).select(*self.schema.names)

    def _if_repeated(self, stored_df: DataFrame) -> None:
        return None


class UpsertTable(Journal):
    """A table that keeps the latest row per key. Keys must be unique within a batch."""

    def _fold(self, stored_df: DataFrame) -> DataFrame:
        value_cols = (name for name in self.schema.names if name not in self.keys)
        latest_values = (F.max_by(name, BATCH).alias(name) for name in value_cols)
        return (
            stored_df.groupBy(*self.keys).agg(*latest_values).select(*self.schema.names)
        )

    def _if_repeated(self, stored_df: DataFrame) -> None:
        return None

    def _merged(self, layers: Sequence[Layer]) -> DataFrame:
        """Merge layers. The base layer, usually the largest, is not shuffled if updates are few."""
        if len(layers) < 2:
            return super()._merged(layers)
        base_df = self._scan(layers[:1])
        updates_df = self._scan(layers[1:])
        unchanged_df = lookup(
            base_df, updates_df.select(*self.keys), self.keys, "anti", match_nulls=True
        )
        return unchanged_df.select(*self.schema.names).union(self._fold(updates_df))


def _compute_covering_ranges(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return up to `MAX_RANGES` ranges covering all clustering keys, split at the widest gaps."""
    min_max = F.min(PLACE).alias("low"), F.max(PLACE).alias("high")
    low, high = keys_df.agg(*min_max).first()
    if low is None:
        return []
    bucket_id = F.shiftright(PLACE, max((high - low).bit_length() - INTERVAL_BITS, 0))
    buckets = sorted(
        keys_df.groupBy(bucket_id).agg(*min_max).select("low", "high").collect()
    )
    gaps = [(left["high"], right["low"]) for left, right in zip(buckets, buckets[1:])]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = [
        low,
        *sorted(bound for gap in widest_gaps if gap[1] - gap[0] > 1 for bound in gap),
        high,
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def _build_range_filter(ranges: Sequence[tuple[int, int]]) -> Column:
    predicates = (f"({PLACE} >= {low}L AND {PLACE} <= {high}L)" for low, high in ranges)
    return F.expr(" OR ".join(predicates))
