"""Streaming sinks with exactly-once output across restarts.

Each sink stores its table and checkpoint in the same folder. Set ``trigger_interval`` (e.g. '1 minute')
for a long-running job; without it, the job processes the available data and stops.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartclock.sources.stored import KeyedTable

_MAINTENANCE_INTERVAL_SECONDS = 5
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """Started streaming queries, a reader for their output table, and a maintenance callback to run while waiting."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    meanwhile: Callable[[], None] = lambda: None

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the output table. If one fails, all are stopped."""
        try:
            while not all(
                [
                    query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS)
                    for query in self.queries
                ]
            ):
                self.meanwhile()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job with the same folder resumes from its checkpoint."""
        for query in self.queries:
            query.stop()


def _create_stream_writer(
    stream_df: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).trigger(**trigger)


def start_append_sink(
    stream_df: DataFrame, folder: str, trigger_interval: str | None
) -> StreamJob:
    """Append a stream to a Parquet table using Spark's file sink, which records committed files in a metadata log."""
    table_path = f"{folder}/table"
    query = (
        _create_stream_writer(stream_df, folder, trigger_interval)
        .format("parquet")
        .start(table_path)
    )
    return StreamJob(
        [query],
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            table_path
        ),
    )


def start_upsert_sink(
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    key_range: Column,
    folder: str,
    trigger_interval: str | None,
) -> StreamJob:
    """Write a streaming aggregation to a table by upserting the groups updated in each micro-batch.

    Rows are running totals rather than increments, so replaying a batch is idempotent.
    """
    table = KeyedTable(
        aggregated_df.sparkSession,
        f"{folder}/table",
        aggregated_df.schema,
        key=key_columns,
        key_range=key_range,
    )
    writer = _create_stream_writer(aggregated_df, folder, trigger_interval).outputMode(
        "update"
    )
    return StreamJob(
        [writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)).start()],
        table.read_or_empty,
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is already configured.

    Spark's default provider holds all state on the heap, and an existing checkpoint can't switch providers.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def start_foreach_batch_sink(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and a delivery id that is stable across replays."""
    return (
        _create_stream_writer(stream_df, folder, trigger_interval)
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
        )
        .start()
    )
