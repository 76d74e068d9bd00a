"""An indexed web page archive of WARC records in seekable Zstandard bundles.

The archive folder contains ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each
record id to a bundle, a frame and an offset within that frame. Every task attempt writes uniquely
named bundles, and Spark commits the index rows of one attempt per task. Bundles missing from the
index are orphans from uncommitted attempts and are never read.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortline.llm.arrays import iter_values
from cohortline.llm.corpus import deduplicate_by_id, to_utf8_bytes
from cohortline.llm.seekable import SeekableReader, SeekableWriter
from cohortline.llm.tasks import Batches, map_batches
from cohortline.llm.warc_records import (
    RESPONSE,
    Record,
    format_record,
    parse_record,
    record_id,
)
from cohortline.operators.frames import get_shuffle_partitions
from cohortline.operators.skew import lookup
from cohortline.sources.files import SharedPath
from cohortline.sources.scratch import broadcast_if_small, materialize, scratch_scope

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int32(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {name: pa.string() for name in Record._fields}
    | {"page_id": pa.int64(), "payload": pa.binary()}
)

# Assign adjacent frames to one task so it reads the bundle's seek table only once for the group.
_FRAMES_PER_GROUP = 16


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive in a shared folder, on a file system accessible to both Spark and PyArrow.

    Larger frames compress better; smaller ones make fetching a single record cheaper.
    """

    folder: str
    frame_bytes: int = 2**19
    level: int = 3

    def write(
        self,
        pages_df: DataFrame,
        min_revisit_bytes: int = 0,
        fetched_at: datetime | None = None,
    ) -> None:
        """Write one record per ``page_id``, with its ``url`` and UTF-8 encoded ``html``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        lowest id is stored as a response and the rest as revisits. Null html becomes an empty
        payload. A missing url becomes ``urn:page:<id>``; whitespace and non-ASCII characters in
        urls are percent-encoded. Rows with a null id are dropped, and duplicate ids keep the row
        with the greatest html. Other columns are ignored. Empty input produces an empty archive.
        Oversized pages are stored in full in a larger frame. The write fails if the folder
        already contains an archive.
        """
        fetched_at = (fetched_at or datetime.now()).astimezone(timezone.utc)
        date = fetched_at.strftime("%Y-%m-%dT%H:%M:%SZ")
        pages_df = pages_df.select(
            F.col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("payload")
        )
        pages_df = deduplicate_by_id(pages_df, "page_id", "payload")
        with scratch_scope():
            revisits_df = _find_revisits(
                pages_df.where(F.length("payload") >= min_revisit_bytes)
            )
            annotated_df = pages_df.join(
                broadcast_if_small(revisits_df), "page_id", "left"
            )
            write_bundle = partial(
                self._write_bundle, self._bundles_uri(pages_df.sparkSession), date
            )
            index_df = map_batches(
                annotated_df, write_bundle, from_arrow_schema(_INDEX_SCHEMA)
            )
            index_df.write.parquet(f"{self.folder}/index")

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the ``bundle``, ``frame`` and ``offset`` for each ``record_id`` and ``page_id``."""
        return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def fetch(self, index_df: DataFrame) -> DataFrame:
        """Fetch the records for the given index rows, with one column per ``Record`` field.

        Only referenced frames are read. Frames are independent, so a large bundle can be split
        across tasks.
        """
        locations_df = index_df.select("bundle", "frame", "offset")
        frame_group = F.floor(F.col("frame") / _FRAMES_PER_GROUP)
        # Set the partition count, or Spark would size partitions by index rows, not record data.
        locations_df = locations_df.repartition(
            get_shuffle_partitions(locations_df), "bundle", frame_group
        )
        locations_df = locations_df.sortWithinPartitions(*locations_df.columns)
        fetch_batches = partial(
            self._fetch_batches, self._bundles_uri(index_df.sparkSession)
        )
        return map_batches(
            locations_df, fetch_batches, from_arrow_schema(_RECORD_SCHEMA)
        )

    def _bundles_uri(self, spark: SparkSession) -> str:
        """Return the fully qualified URI of the bundles folder.

        PyArrow treats paths without a scheme as local, and expects ``s3://`` instead of ``s3a://``.
        """
        return (
            SharedPath(spark, f"{self.folder}/bundles")
            .uri()
            .replace("s3a://", "s3://", 1)
        )

    def _write_bundle(self, uri: str, date: str, batches: Batches) -> Batches:
        batches = filter(len, batches)
        first_batch = next(batches, None)
        if first_batch is None:
            return
        fs, folder = FileSystem.from_uri(uri)
        fs.create_dir(folder)
        bundle = f"{uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{folder}/{bundle}", compression=None) as stream:
            writer = SeekableWriter(stream, self.frame_bytes, self.level)
            for batch in chain([first_batch], batches):
                index_rows = []
                for page_id, url, payload, original in zip(
                    *map(iter_values, batch.columns)
                ):
                    location = writer.add(
                        format_record(page_id, url, payload, date, original)
                    )
                    index_rows.append(
                        (record_id(page_id, date), page_id, bundle, *location)
                    )
                yield _to_record_batch(index_rows, _INDEX_SCHEMA)
            writer.finish()

    def _fetch_batches(self, uri: str, batches: Batches) -> Batches:
        fs, folder = FileSystem.from_uri(uri)
        locations = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for bundle, bundle_rows in groupby(locations, itemgetter(0)):
            with fs.open_input_file(f"{folder}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame, frame_rows in groupby(bundle_rows, itemgetter(1)):
                    content = reader.frame(frame)
                    yield _to_record_batch(
                        (parse_record(content, offset) for *_, offset in frame_rows),
                        _RECORD_SCHEMA,
                    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response and add that page's id as ``refers_to``."""
    records_df = materialize(records_df)
    responses_df = records_df.where(F.col("record_type") == RESPONSE)
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits_df = records_df.where(F.col("record_type") != RESPONSE).drop(*columns)
    resolved_df = lookup(revisits_df, originals_df, "refers_to_record", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _find_revisits(pages_df: DataFrame) -> DataFrame:
    """Map each duplicate page to its ``original``, the lowest-id page with the same payload."""
    digests_df = materialize(
        pages_df.select("page_id", "url", F.sha2("payload", 256).alias("digest"))
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates_df = lookup(
        digests_df.drop("url"), originals_df.where(F.col("copies") > 1), "digest"
    )
    return duplicates_df.where(F.col("page_id") != F.col("original.page_id")).select(
        "page_id", "original"
    )


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)
