"""Spark bucketed tables stored as plain folders.

Spark only supports bucketed reads and writes through its catalog, so each folder is temporarily
registered as an external table while it is written or opened. Dropping the table keeps the files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keep Parquet pages small because a lookup reads whole pages.
PAGE_ROWS = 1_000

# Disabled on read: min/max statistics already prune sorted files, and dictionary filtering would
# decode a column's dictionary once for every key in the predicate.
DICTIONARY_FILTER_OPTION = "parquet.filter.dictionary.enabled"

_BUCKET = "_bucket"


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, hash-partitioned and sorted by ``columns``.

    With no columns there is a single bucket, stored as a plain Parquet folder of any size.
    """

    columns: Sequence[str]
    count: int

    def of_row(self) -> Column:
        """Return an expression for the bucket ID that Spark assigns to each row."""
        return (
            F.pmod(F.hash(*self.columns), F.lit(self.count))
            if self.columns
            else F.lit(0)
        )

    def holding(self, rows: DataFrame) -> set[int]:
        """Return the distinct bucket IDs of the given rows."""
        return {
            bucket_id
            for (bucket_id,) in rows.select(self.of_row()).distinct().collect()
        }

    def pages_each(self, rows: int | None) -> int | None:
        """Estimate the Parquet pages per column in each bucket, if the total row count is known."""
        return rows and rows // (self.count * PAGE_ROWS)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by bucket ID. Spark splits partitions that are skewed by a hot key."""
        if not self.columns:
            return rows
        return (
            rows.withColumn(_BUCKET, self.of_row())
            .hint("rebalance", _BUCKET)
            .drop(_BUCKET)
        )

    def write(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write rows to a new folder. Each task writes one file per bucket it has rows for.

        ``partition_by`` only applies to unbucketed output.
        """
        if not self.columns:
            rows.write.partitionBy(*partition_by).parquet(folder)
            return
        options = {"path": folder, "parquet.page.row.count.limit": PAGE_ROWS}
        writer = rows.write.bucketBy(self.count, *self.columns).sortBy(*self.columns)
        with _temporary_catalog_table(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", **options)

    def files(self, folder: str, bucket_ids: Sequence[int]) -> str:
        """Return a glob pattern matching the files of the given buckets."""
        if len(bucket_ids) == self.count:
            return folder
        return (
            folder
            + "/*_{"
            + ",".join(f"{bucket_id:05}" for bucket_id in bucket_ids)
            + "}.*"
        )

    def read(self, spark: SparkSession, pattern: str, schema_ddl: str) -> DataFrame:
        """Read files as a bucketed table, so joins and grouping by bucket key avoid a shuffle."""
        storage_ddl = (
            f"USING parquet OPTIONS ('{DICTIONARY_FILTER_OPTION}' 'false') "
            f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.count} BUCKETS"
        )
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) {storage_ddl} LOCATION ?",
                [pattern],
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"cohortline_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
