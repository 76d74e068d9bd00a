"""State store configuration and stateful stream deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortline.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Keep state on the executors' disks, and checkpoint only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Default the session's new streams to RocksDB, without overriding explicit settings."""
    for key, value in STATE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit only the first occurrence of each row, treating nulls as equal.

    There is no watermark, so duplicates are dropped however late they arrive and first occurrences
    never are. All copies of a row shuffle to one task, so they are deduplicated map-side first.
    """
    return stream.mapInArrow(
        _deduplicate_within_batches, stream.schema
    ).dropDuplicates()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
