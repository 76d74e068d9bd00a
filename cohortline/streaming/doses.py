"""Streaming jobs for accrual dose reports, which arrive from sites late and with duplicates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortline.functions.records import shot_sort_key
from cohortline.operators.frames import union_by_name
from cohortline.operators.keys import KeySet
from cohortline.operators.skew import lookup
from cohortline.plans.vaccination.shots import shots_among
from cohortline.sources.schemas import ACCRUAL_DOSES, TableSchema
from cohortline.sources.scratch import materialize
from cohortline.sources.store import CommitMetadata, Store
from cohortline.sources.study import Study
from cohortline.streaming.sinks import AppendOnlyTable, for_each_batch
from cohortline.streaming.state import deduplicate_stream
from cohortline.streaming.uploads import replay

DOSE_REPORTS = TableSchema(
    "distinct_dose_reports",
    {
        name: dtype
        for name, dtype in ACCRUAL_DOSES.columns.items()
        if name != "loaded_at"
    },
)
LATEST_DOSES = TableSchema(
    "latest_doses",
    {
        "participant_id": "string",
        "last_day": "double",
        "dose_status": "string",
        "vaccine_type": "string",
        "previous_day": "double",
        "shot_days": "bigint",
    },
    key=("participant_id",),
)

_DAY_KEY = ("participant_id", "study_day")


def deduplicate_dose_reports(doses: DataFrame, store: Store) -> DataStreamWriter:
    """Append each distinct report once. State never expires, as duplicates can arrive any time."""
    return AppendOnlyTable(store, DOSE_REPORTS).append(
        deduplicate_stream(DOSE_REPORTS.conform(doses))
    )


def track_latest_doses(doses: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each participant's vaccination state in ``latest_doses``.

    Streaming state is keyed by participant and shot day, so a participant can have any number of
    days and each is emitted once. The rest is derived from the micro-batch and the stored rows for
    its participants.
    """
    table = store.table(LATEST_DOSES)
    shots = shots_among(doses).dropna(subset="study_day")
    new_days = deduplicate_stream(shots.select(*_DAY_KEY)).withColumn(
        "shot_days", F.lit(1)
    )

    def upsert_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        updates = materialize(batch)
        existing = table.read(among=KeySet(updates.select("participant_id")))
        table.put(
            _summarize_doses(union_by_name([updates, _states_to_dose_days(existing)])),
            metadata,
        )

    reports = shots.select(*_DAY_KEY, shot_sort_key().alias("shot"))
    return for_each_batch(union_by_name([reports, new_days]), table, upsert_batch)


def _states_to_dose_days(states: DataFrame) -> DataFrame:
    """Explode each stored state into its last two shot days, with the total count on the latest."""
    last_two_days = F.posexplode(F.array("last_day", "previous_day")).alias(
        "age", "study_day"
    )
    is_latest = F.col("age") == 0
    return states.select("*", last_two_days).select(
        *_DAY_KEY,
        F.when(is_latest, shot_sort_key()).alias("shot"),
        F.when(is_latest, F.col("shot_days")).alias("shot_days"),
    )


def _summarize_doses(dose_records: DataFrame) -> DataFrame:
    """Return each participant's latest shot, previous shot day and number of shot days."""
    day_count = F.sum("shot_days").alias("shot_days")
    days = materialize(
        dose_records.groupBy(*_DAY_KEY).agg(F.min("shot").alias("shot"), day_count)
    )
    latest = days.groupBy("participant_id").agg(
        F.max("study_day").alias("last_day"),
        F.max_by("shot", "study_day").alias("latest"),
        day_count,
    )
    joined = lookup(days.select(*_DAY_KEY), latest, "participant_id")
    earlier_day = F.when(F.col("study_day") < F.col("last_day"), F.col("study_day"))
    states = joined.groupBy(*latest.columns).agg(
        F.max(earlier_day).alias("previous_day")
    )
    return states.select("*", "latest.dose_status", "latest.vaccine_type")


def stream_new_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the accrual doses as a stream, and return the deduplicated reports."""
    store = Store(spark)
    job = partial(deduplicate_dose_reports, store=store)
    replay(Study.read(spark, data_dir), ["accrual_doses"], job)
    return AppendOnlyTable(store, DOSE_REPORTS).read()


def stream_latest_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the accrual doses as a stream, and return each participant's vaccination state."""
    store = Store(spark)
    job = partial(track_latest_doses, store=store)
    replay(Study.read(spark, data_dir), ["accrual_doses"], job)
    return store.table(LATEST_DOSES).read()
