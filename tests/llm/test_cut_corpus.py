"""Tests for incremental line deduplication, checked against a full recomputation."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortline.llm.cut_corpus import LineDedupCorpus
from cohortline.llm.line_index import LineIndex
from cohortline.sources.store import Store
from cohortline.streaming.uploads import run_available_now
from tests.llm.test_line_index import reference_remove_common_lines
from tests.llm.texts import EDGE_CASE_TEXTS, make_arrow_table, make_random_text
from tests.support.compare import assert_rows_equal

COLUMNS = {
    "doc_id": pa.int64(),
    "revision": pa.int64(),
    "text": pa.string(),
    "deleted": pa.bool_(),
}


def test_each_batch_writes_only_changed_documents(spark, store):
    rng = random.Random(2)
    corpus = LineDedupCorpus(store, LineIndex(min_documents=3, max_folders=2))

    def make_text():
        return "\n".join(f"Line {rng.randrange(90)}" for _ in range(4))

    edge_cases = [*EDGE_CASE_TEXTS, f"line 1\n{make_random_text('long', 50_000)}"]
    first_batch = [
        (n, 1, text, None)
        for n, text in enumerate([*(make_text() for _ in range(60)), *edge_cases])
    ]
    second_batch = [(n, 3, make_text(), n < 5) for n in (*range(10), 100)] + [
        (7, 2, "superseded", False)
    ]
    third_batch = [(n, 2, make_text(), n % 2 == 0) for n in (1, 7, *range(10, 18))]
    latest, expected, indirect_updates = {}, {}, 0
    for batch in (first_batch, second_batch, third_batch, third_batch):
        rows = make_arrow_table(
            [*batch, *batch[:3], (None, 9, "line 1", False)], **COLUMNS
        )
        version = corpus.apply(
            spark.createDataFrame(rows).selectExpr("*", "1 change", "1 is_new")
        )
        prev_latest, prev_expected = dict(latest), expected
        for doc_id, *change in batch:
            latest[doc_id] = max(
                latest.get(doc_id, change), change, key=lambda record: record[0]
            )
        active_docs = [
            (doc_id, text)
            for doc_id, (_, text, deleted) in latest.items()
            if not deleted
        ]
        expected = {
            row[0]: row
            for row in reference_remove_common_lines(active_docs, active_docs, 3)
        }
        assert_rows_equal(corpus.read(), list(expected.values()))

        changed_input_ids = {
            doc_id for doc_id in latest if latest[doc_id] != prev_latest.get(doc_id)
        }
        changed_output_ids = {
            doc_id
            for doc_id in expected
            if expected[doc_id] != prev_expected.get(doc_id)
        }
        assert_rows_equal(
            corpus.table.written_rows(version).select("doc_id"),
            zip(changed_input_ids | changed_output_ids),
        )
        assert version.rows == len(latest)
        indirect_updates += len(changed_output_ids - changed_input_ids)
    assert indirect_updates > 10


def test_stream_failure_before_commit_does_not_double_count_lines(
    spark, store, tmp_path
):
    def fail_commit(*_):
        raise OSError("made-up failure")

    def write_batch(name, *rows):
        pq.write_table(make_arrow_table(rows, **COLUMNS), tmp_path / f"{name}.parquet")

    schema = "doc_id long, revision long, text string, deleted boolean"
    stream = spark.readStream.schema(schema).parquet(str(tmp_path))
    corpus = LineDedupCorpus(store, LineIndex(min_documents=2))
    write_batch(
        "first",
        (1, None, "footer\none", None),
        (2, 0, "two\nFooter", False),
        (2, 0, "a", False),
    )
    run_available_now(corpus.follow(stream))

    write_batch(
        "second", (2, 1, None, True), (2, 1, "footer", False), (3, 1, "three", False)
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_available_now(
            LineDedupCorpus(Store(spark, store.location, fail_commit)).follow(stream)
        )
    assert_rows_equal(corpus.read().select("doc_id", "text"), [(1, "one"), (2, "two")])

    run_available_now(corpus.follow(stream))
    assert_rows_equal(corpus.read(), [(1, 2, "footer\none", []), (3, 1, "three", [])])
    assert_rows_equal(
        corpus.index().reference_counts(spark).select("documents"), [(1,)] * 3
    )


def test_rejects_comparing_indexes_with_different_thresholds(spark):
    with pytest.raises(ValueError, match="what makes a line common"):
        LineIndex(min_documents=2).outdated_by(spark, LineIndex(min_documents=3))
