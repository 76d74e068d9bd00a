"""Versioned Parquet result tables with atomic commits.

Plain Parquet can be neither updated nor safely overwritten while it is read. So every write goes
to a new folder, and a small version file, created last, lists the folders that make up the table::

    <store>/<table>/data/<id>/      a full snapshot, or the delta from one write
    <store>/<table>/versions/3.json

Each folder is a Spark bucketed table. Rows are bucketed by a hash of the full key, which avoids
skew and lets joins on the key run without shuffling the stored rows. Each bucket is sorted by key,
so key lookups skip unrelated Parquet pages. Only buckets that change are rewritten.

An interrupted write has no version file and is never visible to readers. Nothing is deleted, so
earlier versions stay readable. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortline.operators import changes
from cohortline.operators.changes import CHANGE_TYPE, OLD_VALUES
from cohortline.operators.frames import union_by_name
from cohortline.operators.keys import KeySet
from cohortline.sources.buckets import DICTIONARY_FILTER_OPTION, BucketSpec
from cohortline.sources.files import SharedPath
from cohortline.sources.schemas import TableSchema
from cohortline.sources.scratch import new_output_folder

logger = logging.getLogger(__name__)

# Bucket count for a newly written table. Defaults to the number of shuffle partitions.
BUCKET_COUNT_SETTING = "spark.cohortline.tableParts"

# A bucket is compacted into one folder once it has more than this many deltas.
MAX_DELTAS = 8

# Column holding the number of the version that last wrote each row.
WRITTEN_IN = "written_in"

# Commit metadata key for the ID of the last micro-batch that a stream committed.
BATCH_ID_KEY = "batch_id"

_IS_NEW = "_is_new"

CommitMetadata = Mapping[str, object]
PublishValidator = Callable[[TableSchema, DataFrame], None]


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. Version 0 is the empty table before the first write.

    ``parts`` is the bucket count, which is one if ``bucketed_by`` is empty. ``folders`` maps each
    data folder to its active bucket IDs, with later folders overriding earlier ones. ``written``
    is the folder this version added, ``columns`` is its schema, and ``counts`` holds its row counts
    by change type. ``rows`` is the table's row count, if known without a scan. ``notes`` holds
    writer-defined metadata, which is committed atomically with the data and so can track a job's
    progress.
    """

    number: int = 0
    parts: int = 0
    bucketed_by: Sequence[str] = ()
    folders: Mapping[str, Sequence[int]] = field(default_factory=dict)
    written: str | None = None
    columns: str | None = None
    counts: Mapping[str, int] = field(default_factory=dict)
    rows: int | None = 0
    notes: CommitMetadata = field(default_factory=dict)

    @property
    def buckets(self) -> BucketSpec:
        """The bucketing columns and bucket count."""
        return BucketSpec(self.bucketed_by, self.parts)

    @property
    def inserted(self) -> int:
        """The number of keys that the write inserted."""
        return self.counts.get(changes.INSERTED, 0)

    @property
    def updated(self) -> int:
        """The number of existing keys whose values the write changed."""
        return self.counts.get(changes.UPDATED, 0)

    def only(self, bucket_ids: Collection[int]) -> TableVersion:
        """Return this version pruned to the given buckets."""
        pruned = {
            name: [n for n in ids if n in bucket_ids]
            for name, ids in self.folders.items()
        }
        return replace(self, folders={name: ids for name, ids in pruned.items() if ids})

    def patches(self) -> dict[str, list[int]]:
        """Map each delta folder to its bucket IDs that also appear in an earlier folder."""
        seen_ids, deltas = set(), {}
        for name, bucket_ids in self.folders.items():
            deltas[name] = sorted(seen_ids.intersection(bucket_ids))
            seen_ids.update(bucket_ids)
        return {name: bucket_ids for name, bucket_ids in deltas.items() if bucket_ids}

    def with_folder(self, folder: str, bucket_ids: Collection[int]) -> TableVersion:
        """Return this version with the given buckets of ``folder`` added as the newest data."""
        return (
            replace(self, folders={**self.folders, folder: sorted(bucket_ids)})
            if bucket_ids
            else self
        )


class Store:
    """A folder of tables. The location defaults to a new subfolder of the shared folder.

    ``gate`` validates each table just before it is published, and can raise to abort the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        gate: PublishValidator | None = None,
    ):
        self.spark = spark
        self.location = (location or new_output_folder(spark)).rstrip("/")
        self.gate = gate

    def table(self, schema: TableSchema) -> StoredTable:
        """Return the table for this schema, whether or not it has been written yet."""
        return StoredTable(self, schema)

    def publish(self, schema: TableSchema, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the committed rows."""
        table = self.table(schema)
        return table.read(table.replace(rows))


class StoredTable:
    """A versioned table in a store."""

    def __init__(self, store: Store, schema: TableSchema):
        self.spark = store.spark
        self.location = f"{store.location}/{schema.name}"
        self.schema = schema
        self._gate = store.gate

    def version(self, number: int) -> TableVersion:
        """Load the committed version with this number."""
        if number == 0:
            return TableVersion()
        return TableVersion(**json.loads(self._version_file(number).read_text()))

    def latest(self) -> TableVersion:
        """Return the latest version. Numbers are contiguous, so binary search avoids a listing."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return self.version(
            bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1
        )

    def read(
        self, version: TableVersion | None = None, among: KeySet | None = None
    ) -> DataFrame:
        """Read a version (latest by default), optionally filtered to lookup values in ``among``."""
        return self.read_with_origin(version, among).drop(WRITTEN_IN)

    def read_with_origin(
        self, version: TableVersion | None = None, among: KeySet | None = None
    ) -> DataFrame:
        """Like ``read``, but include the number of the version that last wrote each row."""
        df = self._last_written(version or self.latest(), among)
        return among.matching(df, self.schema.lookup_column) if among else df

    def count(self, version: TableVersion) -> int:
        """Return the number of rows in a version."""
        return self.read(version).count() if version.rows is None else version.rows

    def written_rows(self, version: TableVersion) -> DataFrame:
        """Read the rows that a version wrote, including any change types and old values."""
        return self.spark.read.schema(version.columns).parquet(
            self.data_folder(version.written)
        )

    def read_with_changes(self, version: TableVersion) -> DataFrame:
        """Read the full table after an upsert, labelling rows inserted, updated or unchanged."""
        changed = self.written_rows(version)
        previous = self.read(self.version(version.number - 1))
        unchanged = previous.join(changed, list(self.schema.key), "left_anti")
        return union_by_name(
            [changed, unchanged.withColumn(CHANGE_TYPE, F.lit(changes.UNCHANGED))]
        )

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        partition_by: Sequence[str] = (),
    ) -> TableVersion:
        """Overwrite the table with the given rows, committing a new version."""
        base = self._emptied(self.latest())
        rows = base.buckets.gather(self._conformed(rows, is_new=F.lit(True)))
        return self._publish(self._write(base, rows, notes, partition_by))

    def replace_with_copy(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> TableVersion:
        """Like ``replace``, but for rows read from a stored table with the same key.

        Avoids a shuffle if the rows' partitioning already matches the target buckets.
        """
        if not self.schema.key:
            return self.replace(rows, notes)
        base = self._emptied(self.latest())
        rows = self._conformed(rows, is_new=F.lit(True)).repartition(
            base.parts, *self.schema.key
        )
        return self._publish(self._write(base, rows, notes))

    def upsert(
        self,
        batch: DataFrame,
        notes: CommitMetadata | None = None,
        scope: KeySet | None = None,
    ) -> TableVersion:
        """Upsert a batch by key, writing only inserted and updated rows.

        The whole batch is rejected if it has conflicting rows for a key. ``scope`` must cover the
        batch's lookup values, and is used to skip reading unrelated stored rows.
        """
        current = self._current()
        key_columns = self.schema.key
        existing = self._last_written(current, scope).drop(WRITTEN_IN)
        # Shuffle the batch once to match the stored buckets, then compare and write per bucket.
        changed = changes.find_changed_rows(
            existing, self.schema.conform(batch), key_columns, current.parts
        )
        rows = self._conformed(changed, is_new=F.col(CHANGE_TYPE) == changes.INSERTED)
        return self._publish(self._compacted(self._write(current, rows, notes)))

    def put(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        is_new: Column | None = None,
    ) -> TableVersion:
        """Upsert rows without comparing them to the stored data. Expects one row per key.

        If the table has no key, all rows are appended. A keyed table keeps tracking its row count
        only if ``is_new`` identifies the inserts.
        """
        current = self._current()
        if not (self.schema.key and current.folders):
            is_new = F.lit(True)
        current = replace(current, rows=None if is_new is None else self.count(current))
        rows = current.buckets.gather(
            self._conformed(rows, F.lit(is_new).cast("boolean"))
        )
        return self._publish(self._compacted(self._write(current, rows, notes)))

    def export(self) -> str:
        """Export the table to a plain folder that any Parquet reader can load. Return its path."""
        path = f"{self.location}/exports/{uuid4().hex}"
        self.read().write.parquet(path)
        return path

    def data_folder(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self.location}/data/{folder}"

    def _current(self) -> TableVersion:
        latest = self.latest()
        return latest if latest.number else self._emptied(latest)

    def _emptied(self, version: TableVersion) -> TableVersion:
        """Return an empty copy of a version, with the bucketing configured for new tables."""
        columns = list(self.schema.arranged_by)
        conf = self.spark.conf
        num_buckets = int(
            conf.get(BUCKET_COUNT_SETTING, conf.get("spark.sql.shuffle.partitions"))
        )
        return TableVersion(
            version.number, num_buckets if columns else 1, columns, notes=version.notes
        )

    def _last_written(
        self, version: TableVersion, lookup_keys: KeySet | None
    ) -> DataFrame:
        """Return the latest row per key. ``lookup_keys`` prunes the scan but may leave extras."""
        lookup_column = self.schema.lookup_column
        key_columns = list(self.schema.key)
        pages_per_bucket = version.buckets.pages_each(version.rows)
        if lookup_keys and version.folders and version.bucketed_by == [lookup_column]:
            version = version.only(
                version.buckets.holding(lookup_keys.as_table(lookup_column))
            )

        def scan(folders: Mapping[str, Sequence[int]]) -> DataFrame:
            df = self._scan(version, folders)
            return (
                lookup_keys.around(df, lookup_column, pages_per_bucket)
                if lookup_keys
                else df
            )

        df = scan(version.folders)
        deltas = version.patches()
        if not (key_columns and deltas):
            return df
        return changes.drop_superseded_rows(df, scan(deltas), key_columns, WRITTEN_IN)

    def _scan(
        self, version: TableVersion, folders: Mapping[str, Sequence[int]]
    ) -> DataFrame:
        bucket_spec = version.buckets
        ddl = f"{self.schema.ddl}, {WRITTEN_IN} int"
        files = ",".join(
            bucket_spec.files(f"data/{name}", ids) for name, ids in folders.items()
        )
        path_glob = f"{self.location}/{{{files}}}"
        # A bucketed scan runs one task per bucket. That is too many if most buckets are pruned,
        # and too few for a table without a key, whose buckets may be skewed.
        if (
            self.schema.key
            and 2 * len(set().union(*version.folders.values())) > version.parts
        ):
            return bucket_spec.read(self.spark, path_glob, ddl)
        reader = self.spark.read.schema(ddl).option(DICTIONARY_FILTER_OPTION, False)
        df = reader.parquet(path_glob) if folders else reader.parquet().limit(0)
        return df.select(*self.schema.columns, WRITTEN_IN)

    def _conformed(self, rows: DataFrame, is_new: Column) -> DataFrame:
        change_columns = [
            name for name in (CHANGE_TYPE, OLD_VALUES) if name in rows.columns
        ]
        return self.schema.conform(rows, *change_columns, is_new.alias(_IS_NEW))

    def _write(
        self,
        base: TableVersion,
        rows: DataFrame,
        notes: CommitMetadata | None,
        partition_by: Sequence[str] = (),
    ) -> TableVersion:
        """Write the rows to a new folder and return an uncommitted version adding it to ``base``.

        Counts are observed during the write. Spark counts each task once, even if it is retried.
        """
        number = base.number + 1
        folder = uuid4().hex
        bucket_spec = base.buckets
        change_types = (
            changes.COUNTED_CHANGE_TYPES if CHANGE_TYPE in rows.columns else ()
        )
        observation = Observation()
        rows = rows.observe(
            observation,
            F.count_if(_IS_NEW).alias("added"),
            F.collect_set(bucket_spec.of_row()).alias("filled"),
            *[
                F.count_if(F.col(CHANGE_TYPE) == name).alias(name)
                for name in change_types
            ],
        ).drop(_IS_NEW)
        versioned_rows = rows.withColumn(WRITTEN_IN, F.lit(number))
        bucket_spec.write(versioned_rows, self.data_folder(folder), partition_by)
        metrics = observation.get
        changes.raise_on_conflicts(metrics)
        return replace(
            base.with_folder(folder, metrics["filled"]),
            number=number,
            written=folder,
            columns=", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes),
            counts={name: metrics[name] for name in change_types},
            rows=None if base.rows is None else base.rows + metrics["added"],
            notes={**base.notes, **(notes or {})},
        )

    def _compacted(self, version: TableVersion) -> TableVersion:
        """Compact buckets with more than ``MAX_DELTAS`` deltas and return the resulting version."""
        folder_counts = Counter(
            bucket_id for ids in version.folders.values() for bucket_id in ids
        )
        to_compact = {
            bucket_id
            for bucket_id, count in folder_counts.items()
            if count > MAX_DELTAS + 1
        }
        if not to_compact:
            return version
        folder = uuid4().hex
        df = self.read_with_origin(version.only(to_compact))
        version.buckets.write(version.buckets.gather(df), self.data_folder(folder))
        return version.only(folder_counts.keys() - to_compact).with_folder(
            folder, to_compact
        )

    def _publish(self, version: TableVersion) -> TableVersion:
        if self._gate:
            self._gate(self.schema, self.read(version))
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        summary = (
            f": {version.inserted} added, {version.updated} updated"
            if version.counts
            else ""
        )
        path = self.data_folder(version.written)
        logger.info("published version %d in %s%s", version.number, path, summary)
        return version

    def _version_file(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/versions/{number}.json")
