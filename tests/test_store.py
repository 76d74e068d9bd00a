"""Tests for publishing and upserting stored tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortline import queries
from cohortline.operators.changes import ConflictingRowsError
from cohortline.operators.keys import KeySet
from cohortline.sources.schemas import TableSchema
from cohortline.sources.store import MAX_DELTAS, BUCKET_COUNT_SETTING, Store
from tests.support.compare import assert_rows_equal
from tests.support.work import capture_job_metrics, find_plan_nodes

SCHEMA = TableSchema(
    "things", {"id": "string", "text": "string", "amount": "double"}, ("id",)
)


@pytest.fixture
def table(store):
    return store.table(SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: SCHEMA.from_records(
        spark, [dict(zip(SCHEMA.columns, row)) for row in values]
    )


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == list(SCHEMA.columns.items())
    assert table.read().isEmpty()


def test_upsert_tracks_inserted_updated_and_unchanged_rows(table, rows):
    table.replace(
        rows(("a_1", "x", 1.2), ("ab1", "x", 1.7), ("b", None, None), ("c", "x", 0.0))
    )
    version = table.upsert(
        rows(
            ("a_1", "x", 1.7), ("b", None, None), ("c", "x", None), ("d", "it's", None)
        )
    )
    assert (version.inserted, version.updated) == (1, 2)
    expected = [
        ("a_1", "x", 1.7, "updated"),
        ("ab1", "x", 1.7, "unchanged"),
        ("b", None, None, "unchanged"),
        ("c", "x", None, "updated"),
        ("d", "it's", None, "inserted"),
    ]
    assert_rows_equal(table.read_with_changes(version), expected)
    assert_rows_equal(table.read(), [row[:-1] for row in expected])
    assert_rows_equal(
        table.spark.read.parquet(table.export()), [row[:-1] for row in expected]
    )


def test_upsert_is_idempotent(table, rows):
    batch_df = rows(("a", "", 1.7), ("a", "", 1.7), ("b", None, -1.0))
    first = table.upsert(batch_df)
    second = table.upsert(batch_df)
    assert (first.inserted, second.inserted, second.updated) == (2, 0, 0)
    assert second.folders == first.folders
    assert_rows_equal(
        table.read_with_changes(second).select("change_type"), [("unchanged",)] * 2
    )


def test_upsert_conforms_batch_to_table_schema(spark, table):
    table.upsert(spark.sql("SELECT 2 AS amount, 'extra' AS note, 'x' AS text, 7 AS id"))
    assert table.read().dtypes == list(SCHEMA.columns.items())
    assert_rows_equal(table.read(), [("7", "x", 2.0)])


@pytest.mark.parametrize(
    "batch", [[("a", "x"), ("a", "X")], [("a", "x"), ("a",)], [(None, "x")]]
)
def test_upsert_rejects_conflicting_rows_and_null_keys(table, rows, batch):
    initial_version = table.replace(rows(("a", "old", 1.0)))
    with pytest.raises(ConflictingRowsError):
        table.upsert(rows(("fine", "x"), *batch))
    assert table.latest() == initial_version


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(("a", "old", 1.0)))
    failing_col = F.when(F.col("id") == 999, F.raise_error("disk full")).otherwise(
        "new"
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(1000).withColumns({"text": failing_col, "amount": F.lit(0)})
        )
    assert_rows_equal(table.read(), [("a", "old", 1.0)])


def test_quality_gate_validates_full_table_and_blocks_publish(spark, store, rows):
    def require_at_most_one_row(_, df):
        if df.count() > 1:
            raise ValueError("too many")

    table = Store(spark, store.location, gate=require_at_most_one_row).table(SCHEMA)
    table.upsert(rows(("a", "x", 1.0)))
    with pytest.raises(ValueError, match="too many"):
        table.upsert(rows(("b", "x", 1.0)))
    assert_rows_equal(table.read(), [("a", "x", 1.0)])


def test_publish_fails_on_concurrent_write(spark, store, table, rows):
    def commit_concurrent_write(*_):
        table.replace(rows(("a", "other", 1.0)))

    with pytest.raises(FileExistsError):
        Store(spark, store.location, gate=commit_concurrent_write).publish(
            SCHEMA, rows(("a", "mine", 1.0))
        )
    assert_rows_equal(table.read(), [("a", "other", 1.0)])


def test_deltas_are_compacted_and_old_versions_stay_readable(table, rows):
    first = table.replace(rows(("a", "x", -1.0), ("b", "x", -1.0)), {"origin": "test"})
    for i in range(MAX_DELTAS + 2):
        table.put(rows(("a", "x", i)), {"last": i})
    assert len(table.latest().folders) < MAX_DELTAS
    assert table.latest().notes == {"origin": "test", "last": MAX_DELTAS + 1}
    assert_rows_equal(table.read(), [("a", "x", MAX_DELTAS + 1), ("b", "x", -1.0)])
    assert_rows_equal(
        table.read(table.version(first.number)), [("a", "x", -1.0), ("b", "x", -1.0)]
    )


@pytest.fixture
def large_table(spark, table):
    table.replace(
        spark.range(80_000).withColumns({"text": F.lit("x"), "amount": F.lit(0)})
    )
    return table


def count_rows_on_disk(table):
    files = Path(table.location).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_point_lookup_reads_one_page_of_one_bucket(spark, large_table, rows):
    lookup_df = large_table.read(among=KeySet(rows(("4711",)).select("id")))
    with capture_job_metrics(spark) as metrics:
        assert_rows_equal(lookup_df, [("4711", "x", 0.0)])
    assert sum(large_table.location in file for file in lookup_df.inputFiles()) == 1
    assert 1 <= metrics.rows_read("amount") <= 1_000


def test_lookup_supports_large_key_sets(spark, large_table):
    keys = KeySet(spark.range(79_000, 81_000).select(F.col("id").cast("string")))
    assert large_table.read(among=keys).count() == 1_000


def test_single_key_upserts_write_and_compact_only_affected_bucket(large_table, rows):
    initial_files = set(large_table.read().inputFiles())
    scope = KeySet(rows(("7",)).select("id"))
    for i in range(1, MAX_DELTAS + 1):
        large_table.upsert(rows(("7", "x", i)), scope=scope)
    assert count_rows_on_disk(large_table) == 80_000 + MAX_DELTAS

    version = large_table.upsert(rows(("7", "last", 0.0)), scope=scope)
    assert len(initial_files - set(large_table.read().inputFiles())) == 1
    assert count_rows_on_disk(large_table) < 80_000 * (1 + 1.1 / version.parts)
    assert version.rows == large_table.read().count() == 80_000
    origin_counts_df = (
        large_table.read_with_origin().groupBy("text", "written_in").count()
    )
    assert_rows_equal(origin_counts_df, [("x", 1, 79_999), ("last", version.number, 1)])


@pytest.mark.parametrize("parts", [8, 5])
def test_upsert_shuffles_only_incoming_batch(spark, store, configure, parts):
    def make_visits(row_count, text):
        return spark.range(row_count).selectExpr(
            "id DIV 3 AS person", "id % 3 AS n", f"'{text}' text"
        )

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BUCKET_COUNT_SETTING, parts)
    columns = {"person": "string", "n": "int", "text": "string"}
    table = store.table(TableSchema("visits", columns, key=("person", "n")))
    table.replace(make_visits(900, "first"))
    for row_count, text, expected in [
        (300, "a", (0, 300)),
        (600, "a", (0, 300)),
        (999, "b", (99, 900)),
    ]:
        with capture_job_metrics(spark) as metrics:
            version = table.upsert(make_visits(row_count, text))
        assert (version.inserted, version.updated) == expected
        shuffles = metrics.nodes("Exchange")
        assert metrics.scans() and not any(
            list(find_plan_nodes(node, "Scan")) for node in shuffles
        )
        assert metrics.rows_shuffled() == row_count * (1 if parts == 8 else 2)
        assert len(table.written_rows(version).inputFiles()) == parts
    assert not spark.catalog.listTables(pattern="cohortline_*")


def test_row_counts_come_from_write_metrics(spark, table, rows):
    with capture_job_metrics(spark) as metrics:
        table.replace(rows(("a", "x"), ("b", "x")))
        version = table.put(rows(("b", "y"), ("c", "y")), is_new=F.col("id") == "c")
        assert table.count(version) == 3
    assert not metrics.scans()

    assert table.put(rows(("c", "z"), ("d", "z"))).rows is None
    assert table.put(rows(("e", "z")), is_new=F.lit(True)).rows == 5


def test_keyless_table_appends_all_rows_and_compacts_deltas(store, rows):
    log_table = store.table(TableSchema("log", SCHEMA.columns))
    for _ in range(MAX_DELTAS + 3):
        version = log_table.put(rows(("a", "x", 1.0)))
    assert (len(version.folders), version.rows) == (2, MAX_DELTAS + 3)
    assert_rows_equal(log_table.read(), [("a", "x", 1.0)] * version.rows)


@pytest.mark.parametrize("name", ["vial_loss_model", "visit_pattern_clusters"])
def test_models_run_in_same_session_after_observed_write(
    spark, table, rows, small_dir, name
):
    table.replace(rows(("a", "x", 1.0)))
    assert getattr(queries, name)(spark, small_dir).collect()
