"""Tests that lookups, upserts and streaming micro-batches prune their reads by key."""

import random

import pytest
from pyspark.sql import functions as F

from cohortline import Study
from cohortline.operators.frames import union_by_name
from cohortline.operators.keys import MAX_RANGES, KeySet
from cohortline.plans.refresh.incremental import refresh_from_deliveries
from cohortline.sources.buckets import PAGE_ROWS
from cohortline.sources.schemas import SUBMITTED_VISITS, TIMELINE, TableSchema
from cohortline.sources.staging import load_delivery
from cohortline.sources.store import BUCKET_COUNT_SETTING, Store
from cohortline.streaming.receipts import RECEIVED_TOTALS, maintain_received_totals
from cohortline.streaming.uploads import run_available_now, read_uploads
from tests.support.compare import assert_rows_equal
from tests.support.tables import write_table
from tests.support.work import capture_job_metrics

ROWS, PARTS = 200_000, 8
VIALS = TableSchema("vials", {"label": "string", "amount": "int"}, key=("label",))
VISITS = TableSchema(
    "visits",
    {"person": "string", "number": "int", "amount": "int"},
    key=("person", "number"),
)

# A key range can start and end mid-page in each bucket.
MAX_EXTRA_ROWS_READ = 2 * PARTS * PAGE_ROWS

# A table with many more pages than a batch has keys.
LONG_ROWS = 2_000_000
LONG_PARTS = 2
SHORT_PAGE = 100


def label(number):
    return f"11_{number // 50:06}_{number % 50:02}"


def keys(spark, values):
    return KeySet(
        spark.range(1).select(F.explode(F.split(F.lit("|".join(values)), r"\|")))
    )


@pytest.fixture(scope="module")
def numbered(spark):
    number = F.col("id")
    return spark.range(ROWS).withColumns(
        {
            "label": F.format_string("11_%06d_%02d", F.floor(number / 50), number % 50),
            "person": F.format_string("11_%06d", F.floor(number / 5)),
            "number": number % 5,
            "amount": F.lit(0),
        }
    )


@pytest.fixture(scope="module")
def filled(spark, numbered):
    store = Store(spark)
    for schema in (VIALS, VISITS):
        store.table(schema).replace(numbered)
    return store


@pytest.fixture(scope="module")
def long_store(spark):
    store, number = Store(spark), F.col("id")
    label_col = F.format_string("11_%06d_%02d", F.floor(number / 50), number % 50)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("cohortline.sources.buckets.PAGE_ROWS", SHORT_PAGE)
        spark.conf.set(BUCKET_COUNT_SETTING, LONG_PARTS)
        df = spark.range(LONG_ROWS).select(label_col, F.lit(0)).toDF(*VIALS.columns)
        store.table(VIALS).replace(df)
        spark.conf.unset(BUCKET_COUNT_SETTING)
    return store


@pytest.fixture
def long_table(long_store, monkeypatch):
    monkeypatch.setattr("cohortline.sources.buckets.PAGE_ROWS", SHORT_PAGE)
    return long_store.table(VIALS)


@pytest.mark.parametrize(
    "scattered, neighbours", [(200, 0), (201, 0), (5_000, 0), (500, 20_000)]
)
def test_scattered_lookup_reads_one_page_per_key_per_bucket(
    spark, long_table, scattered, neighbours
):
    numbers = {
        *random.Random(scattered).sample(range(LONG_ROWS), scattered),
        *range(neighbours),
    }
    lookup_keys = [label(number) for number in numbers]
    with capture_job_metrics(spark) as metrics:
        rows = long_table.read(among=keys(spark, lookup_keys)).collect()
    assert sorted(row.label for row in rows) == sorted(lookup_keys)
    # When scattered keys share a range with the contiguous keys, all rows in between are read too.
    shared_range_rows = 3 * LONG_ROWS // MAX_RANGES if neighbours else 0
    assert (
        metrics.rows_read("amount")
        <= scattered * LONG_PARTS * SHORT_PAGE + shared_range_rows
    )


def test_upsert_of_scattered_keys_prunes_pages(spark, long_table):
    scope = keys(spark, map(label, random.Random(0).sample(range(LONG_ROWS), 500)))
    batch_df = scope.as_table("label").withColumn("amount", F.lit(1))
    for expected_updates in (500, 0):
        with capture_job_metrics(spark) as metrics:
            version = long_table.upsert(batch_df, scope=scope)
        assert (version.inserted, version.updated, version.rows) == (
            0,
            expected_updates,
            LONG_ROWS,
        )
        assert metrics.rows_read("amount") <= 500 * (LONG_PARTS * SHORT_PAGE + 1)


@pytest.mark.parametrize("pages", [MAX_RANGES + 1, 290, None])
@pytest.mark.parametrize("kind", ["string", "long"])
def test_pruning_retains_all_requested_keys(spark, kind, pages):
    rng = random.Random(0)
    if kind == "long":
        values = {-(2**63), 2**63 - 1, *rng.sample(range(-5_000, 5_000), 597)}
    else:
        tokens = ["a", " ", "'", "\\", "${a}", "\x00", "é", "🙂"]
        values = {
            "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(2_000)
        }
    values = sorted(values)[:599]
    df = spark.createDataFrame(zip(values), f"id {kind}")
    key_set = KeySet(spark.createDataFrame(zip(values[::2]), f"id {kind}"))
    retained_ids = {row.id for row in key_set.around(df, "id", pages).collect()}
    assert retained_ids >= set(values[::2]) and (pages or len(retained_ids) == 300)


@pytest.mark.parametrize("count", [200, 201, 5_000])
def test_contiguous_lookup_prunes_pages(spark, filled, count):
    lookup_keys = [label(number) for number in range(99_900, 99_900 + count)]
    with capture_job_metrics(spark) as metrics:
        result_df = filled.table(VIALS).read(among=keys(spark, lookup_keys))
        assert_rows_equal(result_df, [(key, 0) for key in lookup_keys])
    assert count <= metrics.rows_read("amount") <= count + MAX_EXTRA_ROWS_READ


def test_outlier_keys_do_not_widen_contiguous_range(spark, filled):
    lookup_keys = [
        label(number) for number in (3, *range(70_000, 75_000), 140_000, ROWS - 1)
    ]
    with capture_job_metrics(spark) as metrics:
        assert (
            len(filled.table(VIALS).read(among=keys(spark, lookup_keys)).collect())
            == 5_003
        )
    assert (
        metrics.rows_read("amount")
        <= 5_000 + MAX_EXTRA_ROWS_READ + 3 * PARTS * PAGE_ROWS
    )


@pytest.mark.parametrize("count", [200, 201, 5_000])
def test_scoped_upsert_prunes_pages(spark, filled, numbered, count):
    batch_df = numbered.filter(F.col("id").between(50_000, 50_000 + 5 * count - 1))
    batch_df = batch_df.withColumn(
        "amount", F.when(F.col("id") == 50_000, count).otherwise(0)
    )
    with capture_job_metrics(spark) as metrics:
        version = filled.table(VISITS).upsert(
            batch_df, scope=KeySet(batch_df.select("person"))
        )
    assert (version.inserted, version.updated, version.rows) == (0, 1, ROWS)
    assert 5 * count <= metrics.rows_read("amount") <= 5 * count + MAX_EXTRA_ROWS_READ


def test_streaming_micro_batches_prune_pages(spark, store, numbered, tmp_path):
    vials_df = numbered.selectExpr(
        "label aliquot_id", "label specimen_id", "1 aliquot_volume"
    )
    specimens_df = numbered.selectExpr("label specimen_id", "label visit_id")
    study = Study({"aliquots": vials_df, "biospecimens": specimens_df}.get)
    stream = read_uploads(spark, "vial_receipts", str(tmp_path))
    job = maintain_received_totals(stream, study, store)

    def ingest_receipts(numbers):
        rows = [(label(number),) for number in numbers]
        write_table(tmp_path / f"{len(rows)}.parquet", "vial_receipts", rows)
        run_available_now(job)

    ingest_receipts(range(0, ROWS, 2))
    for start, count in [(10_001, 200), (50_001, 201), (100_001, 5_000)]:
        with capture_job_metrics(spark) as metrics:
            ingest_receipts(range(start, start + 2 * count, 2))
        # The micro-batch also rereads its own rows a few times.
        assert (
            2 * count
            <= metrics.rows_read("aliquot_volume")
            <= 4 * count + MAX_EXTRA_ROWS_READ
        )
        assert count <= metrics.rows_read("receipts") <= count + MAX_EXTRA_ROWS_READ
    totals_table = store.table(RECEIVED_TOTALS)
    assert (
        totals_table.read().count() == totals_table.latest().rows == ROWS // 2 + 5_401
    )


def test_small_delivery_avoids_full_table_scan(spark, store, numbered):
    visits_df = numbered.selectExpr(
        "label visit_id", "person participant_id", "number raw_day", "id"
    )
    visits_df = union_by_name([visits_df, SUBMITTED_VISITS.empty(spark)])
    first_visits_df = numbered.filter("number = 0")
    is_late = F.col("id").between(100_000, 101_004) & (F.col("raw_day") == 0)
    participants_df = first_visits_df.selectExpr(
        "person participant_id", "date(NULL) anchor_date"
    )
    staging_store = Store(spark)
    load_delivery(
        {
            "participants": participants_df,
            "submitted_visits": visits_df.filter(~is_late),
        },
        staging_store,
        1,
    )
    refresh_from_deliveries(staging_store, store, [TIMELINE])

    load_delivery({"submitted_visits": visits_df.filter(is_late)}, staging_store, 2)
    with capture_job_metrics(spark) as metrics:
        refresh_from_deliveries(staging_store, store, [TIMELINE])
    version = store.table(TIMELINE).latest()
    assert (version.inserted, version.updated, version.rows) == (201, 4 * 201, ROWS)
    assert metrics.rows_read() < 3 * MAX_EXTRA_ROWS_READ


@pytest.mark.parametrize("is_small", [True, False], ids=["one file", "many files"])
def test_ranges_cover_arbitrary_keys_and_filter_is_exact(
    spark, configure, monkeypatch, is_small
):
    if not is_small:
        monkeypatch.setattr("cohortline.sources.scratch.MAX_BROADCAST_BYTES", -1)
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    values = sorted(
        {"".join(rng.choices("0a_ 'é🙂", k=rng.randrange(6))) for _ in range(2_000)}
    )
    lookup_keys = rng.sample(values, 500)
    key_set = keys(spark, lookup_keys)
    bounds = [bound for key_range in key_set.ranges for bound in key_range]
    assert len(key_set.ranges) == MAX_RANGES and bounds == sorted(bounds)
    assert_rows_equal(
        key_set.narrow(keys(spark, values).as_table("text"), "text"), zip(lookup_keys)
    )


def test_integer_key_ranges_split_at_largest_gaps(spark):
    key_ranges = [
        (-(2**63), -(2**63) + 99),
        (-150, 150),
        (10**12, 10**12 + 99),
        (2**63 - 1,) * 2,
    ]
    numbers = [
        number for first, last in key_ranges for number in range(first, last + 1)
    ]
    key_set = KeySet(spark.createDataFrame(zip(numbers), "id long"))
    assert sum(last - first + 1 for first, last in key_set.ranges) == len(numbers)
    assert_rows_equal(key_set.around(key_set.as_table("id"), "id"), zip(numbers))


def test_null_keys_never_match(spark):
    nulls_df = spark.sql("SELECT string(NULL) AS id")
    assert KeySet(nulls_df).narrow(nulls_df, "id").isEmpty()
