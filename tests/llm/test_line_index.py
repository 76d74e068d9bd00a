"""Tests for cuckoo filters and the line index, checked against a full recount of all lines."""

import random
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortline.llm.arrays import mix64
from cohortline.llm.corpus import select_document_texts
from cohortline.llm.cuckoo import CuckooFilter, ShardedFilter
from cohortline.llm.line_index import LineIndex
from cohortline.llm.lines import restore_lines
from cohortline.llm.queries import drop_common_lines
from cohortline.operators.skew import HEAVY_ROWS_SETTING
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    make_random_text,
)
from tests.support.compare import assert_rows_equal
from tests.support.work import capture_job_metrics

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normalize_line(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER_CASE)


def reference_remove_common_lines(rows, indexed_rows, min_documents, min_length=1):
    counts = Counter(
        key
        for _, text in indexed_rows
        for key in set(map(normalize_line, (text or "").split("\n")))
    )
    common = {
        key
        for key, n in counts.items()
        if n >= min_documents and len(key) >= min_length
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        cleaned_text = "\n".join(
            line for line in lines if normalize_line(line) not in common
        )
        dropped = [
            (line_number, line)
            for line_number, line in enumerate(lines)
            if normalize_line(line) in common
        ]
        yield doc_id, len(lines), cleaned_text, dropped


def make_hashes(values):
    return mix64(np.array(list(values), np.uint64))


def read_stored_filters(index):
    serialized_filters = pq.read_table(f"{index.folders[-1]}/filters")[
        "filter"
    ].to_pylist()
    return [CuckooFilter(data) for data in serialized_filters]


@given(st.lists(st.sets(st.integers(0, 150))))
def test_filter_has_no_false_negatives_after_inserts_and_deletes(batches):
    cuckoo, members = CuckooFilter(bytes(512)), set()
    for batch in batches:
        cuckoo.delete(make_hashes(batch & members))
        assert cuckoo.insert(make_hashes(batch - members))
        cuckoo = CuckooFilter(bytes(cuckoo))
        members = members ^ batch
        assert (
            len(cuckoo) == len(members) and cuckoo.contains(make_hashes(members)).all()
        )


def test_filter_reaches_high_load_factor_with_low_false_positive_rate():
    cuckoo = CuckooFilter(bytes(2**15))
    assert cuckoo.insert(make_hashes(range(15_000)))
    assert cuckoo.contains(make_hashes(range(15_000))).all()
    assert 0 < cuckoo.contains(make_hashes(range(15_000, 515_000))).mean() < 2e-4
    assert not cuckoo.insert(make_hashes(range(15_000, 17_000)))


def test_delete_removes_only_one_entry_on_fingerprint_collision():
    colliding_hashes = np.array([7, 7 + 2**63], np.uint64)
    cuckoo = CuckooFilter.holding(colliding_hashes)
    cuckoo.delete(colliding_hashes[:1])
    assert cuckoo.contains(colliding_hashes[1:]).all()
    cuckoo.delete(colliding_hashes[1:])
    assert not cuckoo.contains(colliding_hashes).any()


def test_sharded_filter_matches_per_shard_lookups():
    filters = [CuckooFilter.holding(make_hashes(range(size))) for size in (500, 0, 3)]
    probe_hashes = make_hashes(np.arange(3_000) // 3)
    shards = np.arange(3_000) % 3
    expected = np.choose(shards, [cuckoo.contains(probe_hashes) for cuckoo in filters])
    assert (
        ShardedFilter(filters).contains(shards, probe_hashes).tolist()
        == expected.tolist()
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(medium_dir, "documents", "drop_common_lines")
    assert any(dropped for _, _, dropped, _ in expected)
    assert_rows_equal(drop_common_lines(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "is_broadcast", [True, False], ids=["small filters", "large filters"]
)
def test_handles_edge_case_texts_and_skewed_lines(
    spark, configure, monkeypatch, is_broadcast
):
    if not is_broadcast:
        monkeypatch.setattr("cohortline.sources.scratch.MAX_BROADCAST_BYTES", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure(HEAVY_ROWS_SETTING, 50)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *[f"Subscribe now\n{make_random_text(seed, 5)}\n\n" for seed in range(100)],
        *[
            "\tSUBSCRIBE now \r",
            "subscribe  now",
            " subscribe now",
            "twice\ntwice",
            "twice",
        ],
        *["École", "école", "École", "é", "é", "é"],
        "\n".join(f"subscribe now\nline {n}" for n in range(30_000)),
        make_random_text("long", 100_000),
    ]
    rows = list(enumerate(texts, start=-5))
    docs = make_documents_df(
        spark, [*rows, *rows[:40], (None, "twice")], "key", "numbers", "cut", "keys"
    )
    index = LineIndex(
        3, min_length=2, max_broadcast_bytes=2**20 * is_broadcast
    ).insert(docs)
    cleaned = index.cut(docs)
    assert_rows_equal(
        cleaned, reference_remove_common_lines(rows, rows, 3, min_length=2)
    )
    assert_rows_equal(
        restore_lines(cleaned), [(doc_id, text or "") for doc_id, text in rows]
    )


@pytest.mark.parametrize("max_folders", [8, 2], ids=["never merged", "merged twice"])
def test_incremental_updates_match_full_recount(spark, tmp_path, max_folders):
    rng = random.Random(1)
    probe = [(0, "\n".join(f"line {n}" for n in range(60)))]
    index, indexed_texts = (
        LineIndex(min_documents=3, shards=3, max_folders=max_folders),
        {},
    )
    for step in range(5):
        ids, state_dir = rng.sample(range(40), 22), str(tmp_path / str(step))
        rows = [
            (n, "\n".join(f"Line {rng.randrange(60)}" for _ in range(8))) for n in ids
        ]
        if step % 2:
            index.delete(make_documents_df(spark, rows).drop("text"), state_dir)
            indexed_texts = {
                doc_id: text
                for doc_id, text in indexed_texts.items()
                if doc_id not in ids
            }
        else:
            index.insert(make_documents_df(spark, rows), state_dir)
            indexed_texts.update(rows)
        index = LineIndex.open(spark, state_dir)
        (expected,) = reference_remove_common_lines(probe, indexed_texts.items(), 3)
        assert_rows_equal(index.cut(make_documents_df(spark, probe)), [expected])
        assert sum(map(len, read_stored_filters(index))) == len(expected[-1]) > 0
        assert len(index.folders) <= max_folders


def test_compaction_purges_deleted_documents(spark):
    docs = make_documents_df(spark, [(1, "shared\nprivate"), (2, "shared"), (3, None)])
    before_delete = LineIndex(min_documents=2, max_folders=1).insert(docs)
    after_delete = before_delete.delete(docs.filter("doc_id = 1"))
    (state_dir,) = after_delete.folders
    assert pq.read_table(f"{state_dir}/documents")["doc_id"].to_pylist() == [2, 3]
    assert pq.read_table(f"{state_dir}/references")["change"].to_pylist() == [1]
    assert (before_delete.find(docs).count(), after_delete.find(docs).count()) == (2, 0)
    assert after_delete.delete(docs).insert(docs).find(docs).count() == 2


def test_upsert_skips_entries_for_unaffected_ids(spark):
    def make_docs_in_range(start, stop):
        return spark.range(start, stop, numPartitions=8).selectExpr(
            "id doc_id", "'footer' text"
        )

    index = LineIndex().insert(make_docs_in_range(-8_000, 72_000))
    with capture_job_metrics(spark) as metrics:
        index = index.insert(
            make_docs_in_range(-150, 150).union(
                make_docs_in_range(10**12, 10**12 + 300)
            )
        )
    assert 300 <= metrics.rows_read("update") <= 10_000
    assert_rows_equal(index.reference_counts(spark).select("documents"), [(80_300,)])


def test_lines_are_restored_when_delete_drops_count_below_threshold(spark):
    initial_docs = make_documents_df(spark, [(1, "footer\none"), (2, "two\nfooter")])
    new_docs = make_documents_df(spark, [(3, "Footer\nthree")])
    initial_index = LineIndex(min_documents=3).insert(initial_docs)
    after_insert = initial_index.insert(new_docs).insert(new_docs)
    cleaned = after_insert.cut(initial_docs)
    assert_rows_equal(cleaned.select("text"), [("one",), ("two",)])
    assert [
        pq.read_table(f"{state_dir}/references").num_rows
        for state_dir in after_insert.folders
    ] == [3, 2, 0]

    after_delete = after_insert.delete(new_docs)
    assert_rows_equal(
        after_delete.reference_counts(spark), initial_index.reference_counts(spark)
    )
    assert_rows_equal(after_delete.remove(restore_lines(cleaned)), initial_docs)


def test_full_filter_is_rebuilt_and_exact_counts_reject_false_positives(spark):
    def make_lines(start, stop):
        return "\n".join(f"line {n}" for n in range(start, stop))

    index = LineIndex(min_documents=1, shards=2).insert(
        make_documents_df(spark, [(1, make_lines(0, 10))])
    )
    index = index.insert(make_documents_df(spark, [(2, make_lines(10, 2_000))]))
    assert sum(map(len, read_stored_filters(index))) == 2_000

    probe = make_documents_df(spark, [(3, make_lines(0, 200_000))])
    candidates = index._suspect_lines(
        select_document_texts(probe), index._filters(spark)
    )
    assert 2_000 < candidates.count() < 2_050
    for index_variant in (index, replace(index, max_broadcast_bytes=0)):
        assert_rows_equal(index_variant.find(probe), [(3, list(range(2_000)))])


def test_remove_preserves_columns_and_null_texts(spark):
    docs = make_documents_df(
        spark, [(1, "same\nown"), (2, "same"), (3, None)], "row", "numbers"
    )
    cleaned = LineIndex(min_documents=2).insert(docs).remove(docs)
    assert_rows_equal(
        cleaned, [(*row, "extra", "extra") for row in [(1, "own"), (2, ""), (3, None)]]
    )


def test_empty_table_and_empty_index(spark):
    empty_docs = make_documents_df(spark, [])
    single_doc = make_documents_df(spark, [(1, "a\nb")])
    assert LineIndex().insert(empty_docs).cut(empty_docs).collect() == []
    assert_rows_equal(LineIndex(min_documents=1).cut(single_doc), [(1, 2, "a\nb", [])])
