"""Streaming jobs for submitted visits. They accept arbitrarily late data, so use no watermark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortline.operators.keys import KeySet
from cohortline.plans.refresh.incremental import (
    get_results_to_refresh,
    get_source_tables,
    upsert_results,
)
from cohortline.plans.timeline.build import build_timeline
from cohortline.sources.schemas import SUBMITTED_VISITS, TIMELINE, TableSchema
from cohortline.sources.selection import select_participant_data, build_clustered_lookup
from cohortline.sources.store import CommitMetadata, Store
from cohortline.sources.study import Study
from cohortline.streaming.sinks import for_each_batch, upsert_aggregates
from cohortline.streaming.uploads import replay

FIRST_VISITS = TableSchema(
    "first_visits",
    {
        "participant_id": "string",
        "offset_value": "int",
        "first_visit_id": "string",
        "visits": "bigint",
    },
    key=("participant_id",),
)


def track_first_visits(visits: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each participant's offset, first visit and visit count into ``first_visits``."""
    first_visit = F.min(
        F.when(F.col("raw_day").isNotNull(), F.struct("raw_day", "visit_id"))
    )
    aggregates_df = (
        visits.filter(F.col("participant_id").isNotNull())
        .groupBy("participant_id")
        .agg(
            first_visit["raw_day"].alias("offset_value"),
            first_visit["visit_id"].alias("first_visit_id"),
            F.count("*").alias("visits"),
        )
    )
    return upsert_aggregates(aggregates_df, store.table(FIRST_VISITS))


def maintain_timeline(
    visits: DataFrame, study: Study, store: Store
) -> DataStreamWriter:
    """Incrementally update the stored timeline to match a full build over all ingested visits.

    One visit can renumber and re-date all of a participant's other visits, so each micro-batch is
    added to the store's visit table and the affected participants are rebuilt. The static tables
    are clustered for these lookups once, at job startup.

    The job can resume from a refresh, in which case it also keeps the sample table in sync. A new
    store is initialized with a timeline built from the accrual feed only.
    """
    visits_table = store.table(SUBMITTED_VISITS)
    timeline = store.table(TIMELINE)
    if timeline.latest().number == 0:
        initial_study = study.with_tables(submitted_visits=visits_table.read())
        timeline.replace(build_timeline(initial_study), {"begun_by_stream": True})
    elif (
        visits_table.latest().number == 0
        and "begun_by_stream" not in timeline.latest().notes
    ):
        raise ValueError(
            f"{store.location} lacks the visits behind its timeline; refresh it first"
        )
    result_schemas = get_results_to_refresh(store, [TIMELINE])
    static_tables = [
        name
        for name in get_source_tables(result_schemas)
        if name != SUBMITTED_VISITS.name
    ]
    lookup_static = build_clustered_lookup(store.spark, study, static_tables)

    def lookup_rows(name: str, column: str, keys: KeySet) -> DataFrame:
        is_static = name in static_tables
        return (
            lookup_static(name, column, keys)
            if is_static
            else keys.narrow(visits_table.read(), column)
        )

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        written_df = visits_table.written_rows(visits_table.put(batch_df))
        participant_keys = KeySet(written_df.select("participant_id").dropna())
        participant_data = select_participant_data(lookup_rows, participant_keys)
        # Commit the timeline last, because its commit metadata marks the batch as processed.
        for schema in reversed(result_schemas):
            upsert_results(
                participant_data, store, [schema], metadata, scope=participant_keys
            )

    return for_each_batch(visits, timeline, process_batch)


def stream_first_visit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the submitted visits as a stream and return the resulting first-visit offsets."""
    store = Store(spark)
    job = partial(track_first_visits, store=store)
    replay(Study.read(spark, data_dir), ["submitted_visits"], job)
    return store.table(FIRST_VISITS).read()


def stream_timeline_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the submitted visits as a stream and return the resulting timeline."""
    study = Study.read(spark, data_dir)
    store = Store(spark)
    replay(
        study,
        ["submitted_visits"],
        partial(maintain_timeline, study=study, store=store),
    )
    return store.table(TIMELINE).read()
