"""Per-site monitoring metrics, windowed by load time.

State grows only with the number of sites and time windows, not with row count, so these jobs need
no watermark and never drop late data.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortline.functions.records import is_negative_test, is_positive_test
from cohortline.functions.text import extract_site_code
from cohortline.sources.schemas import TableSchema
from cohortline.sources.store import CommitMetadata, Store
from cohortline.sources.study import Study
from cohortline.streaming.sinks import for_each_batch, upsert_aggregates
from cohortline.streaming.uploads import replay

SESSION_GAP_MINUTES = 30

TEST_POSITIVITY = TableSchema(
    "test_positivity",
    {
        "site": "string",
        "window_start": "date",
        "reports": "bigint",
        "positives": "bigint",
        "negatives": "bigint",
        "positivity": "double",
    },
    key=("site", "window_start"),
)
UPLOAD_SESSIONS = TableSchema(
    "upload_sessions",
    {
        "site": "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "specimens": "bigint",
        "untyped": "bigint",
    },
    key=("site", "first_at"),
)


def track_test_positivity(reports: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``test_positivity`` per site over four-week sliding windows starting each Sunday."""
    # Windows align to 1970-01-01, a Thursday, so a three-day offset starts them on Sunday.
    sliding_window = F.window("loaded_at", "28 days", "7 days", startTime="3 days")
    positives = F.count_if(is_positive_test())
    negatives = F.count_if(is_negative_test())
    counts = (
        reports.filter(F.col("visit_id").isNotNull())
        .groupBy(extract_site_code("visit_id").alias("site"), sliding_window)
        .agg(
            F.count("*").alias("reports"),
            positives.alias("positives"),
            negatives.alias("negatives"),
            F.try_divide(positives, positives + negatives).alias("positivity"),
        )
        .withColumn("window_start", F.to_date("window.start"))
    )
    return upsert_aggregates(counts, store.table(TEST_POSITIVITY))


def detect_upload_sessions(specimens: DataFrame, store: Store) -> DataStreamWriter:
    """Sessionize each site's specimen uploads into ``upload_sessions``.

    A session window would send all of a site's rows to one task. Instead, rows are pre-aggregated
    into tumbling windows (slots) as long as the session gap, so no slot can span two sessions, and
    only the slots are merged. A late row can merge two sessions, so the small output table is
    overwritten after every micro-batch.
    """
    tumbling_window = F.window("loaded_at", f"{SESSION_GAP_MINUTES} minutes")
    slots = specimens.groupBy(
        extract_site_code("specimen_id").alias("site"), tumbling_window
    ).agg(
        F.min("loaded_at").alias("first_at"),
        F.max("loaded_at").alias("last_at"),
        F.count("*").alias("specimens"),
        F.count_if(F.isnull("specimen_type")).alias("untyped"),
    )
    sessions_table = store.table(UPLOAD_SESSIONS)

    def overwrite_sessions(all_slots: DataFrame, metadata: CommitMetadata) -> None:
        sessions_table.replace(_merge_slots_into_sessions(all_slots), metadata)

    return for_each_batch(slots, sessions_table, overwrite_sessions, mode="complete")


def _merge_slots_into_sessions(slots: DataFrame) -> DataFrame:
    site_window = Window.partitionBy("site").orderBy("first_at")
    gap = F.col("first_at") - F.lag("last_at").over(site_window)
    return (
        slots.withColumn(
            "starts_session", gap > F.lit(timedelta(minutes=SESSION_GAP_MINUTES))
        )
        .withColumn("session", F.count_if("starts_session").over(site_window))
        .groupBy("site", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("specimens").alias("specimens"),
            F.sum("untyped").alias("untyped"),
        )
    )


def stream_test_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the test reports as a stream, and return each site's sliding four-week positivity."""
    store = Store(spark)
    job = partial(track_test_positivity, store=store)
    replay(Study.read(spark, data_dir), ["test_reports"], job)
    return store.table(TEST_POSITIVITY).read()


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the specimens as a stream, and return each site's upload sessions."""
    store = Store(spark)
    job = partial(detect_upload_sessions, store=store)
    replay(Study.read(spark, data_dir), ["biospecimens"], job)
    return store.table(UPLOAD_SESSIONS).read()
