"""Streaming sinks that write to stored tables with exactly-once semantics across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cohortline.sources.files import SharedPath
from cohortline.sources.schemas import TableSchema
from cohortline.sources.scratch import scratch_scope
from cohortline.sources.store import BATCH_ID_KEY, CommitMetadata, Store, StoredTable
from cohortline.streaming.state import configure_rocksdb_state_store


class AppendOnlyTable:
    """An append-only table in a store, written by a single stream through Spark's file sink.

    The sink logs each micro-batch's files once all are written, and Spark readers use that log.
    A micro-batch therefore never reads earlier output, and retrying one adds no duplicates.
    """

    def __init__(self, store: Store, schema: TableSchema):
        self.spark = store.spark
        self.location = f"{store.location}/{schema.name}"
        self.schema = schema
        self._rows = f"{self.location}/rows"

    def append(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream to this table."""
        writer = _checkpointed_writer(self.schema.conform(stream), self.location)
        return writer.format("parquet").option("path", self._rows)

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        if not SharedPath(self.spark, self._rows).exists():
            return self.schema.empty(self.spark)
        return self.spark.read.schema(self.schema.ddl).parquet(self._rows)


def for_each_batch(
    stream: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, CommitMetadata], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Return an idempotent writer that calls ``write_batch(batch, metadata)`` per micro-batch.

    Spark may replay the last micro-batch after a restart. ``write_batch`` must commit the table
    with the given metadata, which holds the batch ID, so that a committed batch is not rewritten.
    """

    def write_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        if table.latest().notes.get(BATCH_ID_KEY) == batch_id:
            # Spark must still compute the batch to update its state store.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            write_batch(batch, {BATCH_ID_KEY: batch_id})

    return (
        _checkpointed_writer(stream, table.location)
        .outputMode(mode)
        .foreachBatch(write_if_uncommitted)
    )


def upsert_aggregates(aggregates: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Upsert a streaming aggregation into the table, writing only updated keys."""
    return for_each_batch(aggregates, table, table.put, mode="update")


def _checkpointed_writer(stream: DataFrame, location: str) -> DataStreamWriter:
    configure_rocksdb_state_store(stream.sparkSession)
    return stream.writeStream.option("checkpointLocation", f"{location}/checkpoint")
