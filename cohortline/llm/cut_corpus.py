"""A stored corpus with incremental line deduplication across inserts, updates and deletes.

Each batch of changes updates the line index, which may move lines across its frequency threshold.
Only incoming documents and stored documents containing those lines are processed and written. The
rows and the new index path are committed atomically, so an interrupted batch changes neither.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortline.functions.columns import fill_null
from cohortline.llm.line_index import LineIndex
from cohortline.llm.lines import restore_lines, remove_lines
from cohortline.operators.frames import union_by_name
from cohortline.operators.keys import KeySet
from cohortline.sources.schemas import TableSchema
from cohortline.sources.scratch import broadcast_if_small, materialize, scratch_scope
from cohortline.sources.store import CommitMetadata, Store, TableVersion
from cohortline.streaming.sinks import for_each_batch

# A delete leaves a tombstone with its revision, so a late change cannot restore the document.
CUT_DOCUMENTS = TableSchema(
    "cut_documents",
    {
        "doc_id": "bigint",
        "revision": "bigint",
        "n_lines": "bigint",
        "text": "string",
        "dropped": "array<struct<number:int,line:string>>",
    },
    key=("doc_id",),
)

_INDEX_FOLDER = "line_index"


class LineDedupCorpus:
    """Stored documents with frequent lines removed, equivalent to a full recomputation.

    ``empty_index`` supplies the index settings until the first commit; stored settings then apply.

    A change record has ``doc_id``, ``revision``, ``text`` and a ``deleted`` flag. The highest
    revision wins regardless of arrival order. On a tie, the stored row is kept; within a batch, a
    delete takes precedence, then the maximum text. Null ``revision``, ``deleted`` and ``text``
    default to 0, false and empty. Texts are never truncated. Rows with a null ``doc_id`` and extra
    columns are ignored, and an empty batch changes no rows.
    """

    def __init__(self, store: Store, empty_index: LineIndex = LineIndex()):
        self.table = store.table(CUT_DOCUMENTS)
        self._empty = empty_index

    def read(self) -> DataFrame:
        """Return all non-deleted documents, with the same columns as ``LineIndex.cut``."""
        return self.table.read().filter(F.isnotnull("n_lines")).drop("revision")

    def index(self) -> LineIndex:
        """Return the line index for exactly the documents that ``read`` returns."""
        path = self.table.latest().notes.get(_INDEX_FOLDER)
        return LineIndex.open(self.table.spark, path) if path else self._empty

    def apply(
        self, changes: DataFrame, notes: CommitMetadata | None = None
    ) -> TableVersion:
        """Apply a batch of changes idempotently: replaying it writes no rows."""
        old_index = self.index()
        path = f"{self.table.location}/index/{uuid4().hex}"
        with scratch_scope():
            pending = materialize(self._news(changes))
            deletes = pending.filter("deleted")
            upserts = pending.filter(~F.col("deleted"))
            new_index = old_index.update(deletes, upserts, path)
            stale = old_index.outdated_by(self.table.spark, new_index).join(
                pending, "doc_id", "anti"
            )
            restored = restore_lines(self.table.read(among=KeySet(stale)), ["revision"])
            rows = union_by_name(
                [
                    _cut(materialize(union_by_name([upserts, restored])), new_index),
                    deletes.drop("text"),
                ]
            )
            return self.table.put(
                rows, {**(notes or {}), _INDEX_FOLDER: path}, F.col("is_new")
            )

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that applies each micro-batch of changes exactly once."""
        return for_each_batch(changes, self.table, self.apply)

    def _news(self, changes: DataFrame) -> DataFrame:
        """Return each document's latest change, if its id is new or its revision has increased."""
        change = F.struct(
            fill_null(F.col("revision").cast("long"), 0).alias("revision"),
            fill_null(F.col("deleted"), False).alias("deleted"),
            "text",
        )
        valid = changes.select(
            F.col("doc_id").cast("long"), change.alias("change")
        ).dropna()
        latest = materialize(
            valid.groupBy("doc_id").agg(F.max("change").alias("change"))
        )
        stored = self.table.read(among=KeySet(latest.select("doc_id"))).select(
            "doc_id", "revision"
        )
        is_new = F.isnull("revision")
        is_updated = F.col("change.revision") > F.col("revision")
        pending = latest.join(stored, "doc_id", "left").filter(is_new | is_updated)
        return pending.select("doc_id", "change.*", is_new.alias("is_new"))


def _cut(docs: DataFrame, index: LineIndex) -> DataFrame:
    annotated = docs.join(broadcast_if_small(index.find(docs)), "doc_id", "left")
    deduplicated = annotated.withColumn("cut", remove_lines("text", "numbers"))
    return deduplicated.select("doc_id", "revision", "is_new", "cut.*")
