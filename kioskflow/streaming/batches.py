"""Helpers for running streaming queries in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kioskflow.sources.layers import Journal
from kioskflow.sources.workspace import ScratchScope

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_PARTITIONS = 32


def process_available_batches(
    stream: DataFrame,
    store: str,
    handler: Callable[[DataFrame, int], None],
    *tables: Journal,
) -> None:
    """Call `handler` on each available micro-batch. The last one may be replayed after a restart.

    Once a batch has started, earlier batches can't be replayed. The target `tables` are therefore
    compacted between batches as needed, and once more at the end.
    """

    def compact_and_process(batch_df: DataFrame, batch_id: int) -> None:
        for table in tables:
            if table.is_crowded():
                table.compact(before=batch_id)
        handler(batch_df, batch_id)

    _run_streaming_query(stream, store, compact_and_process, "append")
    for table in tables:
        table.compact()


def process_aggregate_updates(
    aggregates: DataFrame, store: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Process the available batches of a low-cardinality streaming aggregation in update mode.

    Like `process_available_batches`, but `handler` receives only the groups that changed.
    """
    _run_streaming_query(aggregates, store, handler, "update")


def create_small_state_session(
    spark: SparkSession, max_partitions: int = STATE_PARTITIONS
) -> SparkSession:
    """Create a session with `spark`'s config and at most `max_partitions` shuffle partitions.

    A streaming query's partition count is fixed on its first run, and every batch checkpoints each
    partition's state. Low-cardinality aggregations are therefore best read and run in a separate
    session.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark.") or spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        SHUFFLE_PARTITIONS_KEY,
        min(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), max_partitions),
    )
    return session


def _run_streaming_query(
    stream: DataFrame, store: str, handler: Callable, output_mode: str
) -> None:
    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope():
            handler(batch_df, batch_id)

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store}/checkpoint")
        .foreachBatch(process_in_scratch_scope)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
