"""Tests for the stream-stream join that groups rows by hash bucket."""

from collections import Counter

from pyspark.sql import functions as F

from cohortline.streaming import joins
from cohortline.streaming.receipts import CONFIRMED_VIALS, confirm_vials
from cohortline.streaming.sinks import AppendOnlyTable
from cohortline.streaming.uploads import read_uploads
from tests.support.tables import write_table


def test_vials_in_same_bucket_share_state_row_and_match_on_exact_key(
    spark, store, tmp_path
):
    candidates_df = spark.range(60 * joins._BUCKETS).select(F.col("id").cast("string"))
    same_bucket_df = candidates_df.filter(
        F.pmod(F.xxhash64("id"), F.lit(joins._BUCKETS)) == 0
    )
    labels = [label for (label,) in same_bucket_df.collect()]
    uploads = {
        "aliquots": [labels[:20] + labels[:2], labels[20:30] + labels[:1] + [None]],
        "vial_receipts": [labels[10:40] + [None], labels[:5] + labels[:1]],
    }
    for batch_id in range(2):
        for table, batches in uploads.items():
            write_table(
                tmp_path / table / f"{batch_id}.parquet", table, zip(batches[batch_id])
            )
        streams = [
            read_uploads(spark, table, str(tmp_path / table)) for table in uploads
        ]
        query = confirm_vials(*streams, store).trigger(availableNow=True).start()
        query.awaitTermination()

    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 4
    aliquot_ids, receipt_labels = (first + second for first, second in uploads.values())
    expected = Counter(
        vial
        for vial in aliquot_ids
        for label in receipt_labels
        if vial and vial == label
    )
    confirmed_rows = AppendOnlyTable(store, CONFIRMED_VIALS).read().collect()
    assert (
        len(expected) == 25
        and Counter(row.aliquot_id for row in confirmed_rows) == expected
    )
