"""Tests for shuffle size and conflict detection in bucketed upserts."""

from pyspark.sql import functions as F

from cohortline.operators.changes import INSERTED, REJECTED, find_changed_rows
from tests.support.compare import assert_rows_equal
from tests.support.plans import count_operators
from tests.support.work import capture_job_metrics


def test_bucketed_upsert_shuffles_batch_values_once(spark):
    digests = [F.unhex(F.sha2(F.format_string(f"%d/{n}", "id"), 512)) for n in range(8)]
    batch_df = spark.range(1_000).select("id", F.concat(*digests).alias("value"))
    changes_df = find_changed_rows(batch_df.limit(0), batch_df, ["id"], buckets=3)
    assert count_operators(changes_df)["Exchange"] == 1
    with capture_job_metrics(spark) as metrics:
        assert len(changes_df.collect()) == 1_000
    assert 512_000 < metrics.bytes_shuffled() < 1.5 * 512_000


def test_bucketed_upsert_rejects_conflicting_rows(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, None), (3, None), (3, None)]
    batch_df = spark.createDataFrame(rows, "id int, value string")
    changes_df = find_changed_rows(batch_df.limit(0), batch_df, ["id"], buckets=3).drop(
        "value"
    )
    assert_rows_equal(changes_df, [(1, INSERTED), (2, REJECTED), (3, INSERTED)])
