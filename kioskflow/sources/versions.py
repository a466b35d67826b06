"""A commit log of numbered version files that makes writes to a stored table atomic."""

import json
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kioskflow.sources.files import StoragePath
from kioskflow.sources.schemas import widen_id_types


class VersionLog:
    """Commit log stored as `<path>/versions/<number>.json`.

    If two writers commit the same version number, the second one fails.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = StoragePath(spark, f"{path}/versions")

    def latest(self) -> dict:
        """Return the latest version's metadata, including `number`, or `{}` if there is none."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(f"{version}.json")

        # Versions are contiguous, so exponential search finds the latest without listing them all.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return json.loads(self._folder.read_text(f"{latest}.json")) if latest else {}

    def schema_as_written(self, declared_ddl: str) -> StructType:
        """Return the declared schema with ID types widened to match the stored schema."""
        stored_ddl = self.latest().get("schema") or declared_ddl
        return widen_id_types(
            StructType.fromDDL(stored_ddl), StructType.fromDDL(declared_ddl)
        )

    def commit(self, metadata: dict) -> None:
        self._folder.create_text(f"{metadata['number']}.json", json.dumps(metadata))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).where(F.lit(False))
