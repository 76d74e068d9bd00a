"""Pseudonymized tables for external researchers, with subject codes instead of ids and no dates.

Subject codes are random and reveal nothing about a participant. Re-identification requires the
code mapping table, which is kept in a separate store.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.operators.frames import join_partitioned
from cohortline.operators.groups import Groups
from cohortline.operators.skew import run_per_key, tasks_for
from cohortline.plans.per_participant import with_heavy_participants
from cohortline.plans.samples.collection import build_sample_collection
from cohortline.plans.timeline.build import build_timeline
from cohortline.plans.timeline.events import EVENT_TABLES
from cohortline.plans.timeline.infection_tests import build_test_timeline
from cohortline.sources.schemas import TIMELINE, TableSchema
from cohortline.sources.scratch import materialize, scratch_scope
from cohortline.sources.store import Store, StoredTable
from cohortline.sources.study import Study

SUBJECT_CODES = TableSchema(
    "subject_codes",
    {"participant_id": "string", "subject_code": "string", "first_release": "int"},
    key=("participant_id",),
)

RELEASED_COLUMNS = {
    "subject_code": "string",
    "visit_index": "int",
    "cohort": "string",
    "study_day": "int",
    "dose_status": "string",
    "vaccine_type": "string",
    "days_since_dose": "int",
    "data_status": "string",
    "serum_received": "double",
    "pbmc_received": "double",
    "test_result": "string",
}


def release_schema(release_number: int) -> TableSchema:
    """Return the schema of one release's table, sorted by subject code to hide the id order."""
    return TableSchema(
        f"release_{release_number}",
        RELEASED_COLUMNS,
        key=("subject_code", "visit_index"),
    )


def publish_release(
    study: Study, release_number: int, release_store: Store, private_store: Store
) -> DataFrame:
    """Publish one row per timeline visit and return the stored table.

    Subject codes are stable across releases.
    """
    key = list(TIMELINE.key)
    codes = private_store.table(SUBJECT_CODES)
    with scratch_scope():
        study = with_heavy_participants(study, [*EVENT_TABLES, "test_reports"])
        samples = build_sample_collection(study).select(
            *key, "serum_received", "pbmc_received"
        )
        tests = build_test_timeline(study).select(*key, "test_result")
        timeline = materialize(build_timeline(study))
        _assign_new_subject_codes(timeline, codes, release_number)
        with_codes = join_subject_codes(timeline, codes.read(), "participant_id")
        num_tasks = tasks_for(timeline, timeline.count())
        visits = join_partitioned(
            join_partitioned(with_codes, samples, key, num_tasks), tests, key, num_tasks
        )
        return release_store.publish(release_schema(release_number), visits)


def join_subject_codes(visits: DataFrame, codes: DataFrame, join_key: str) -> DataFrame:
    """Join visits to the code mapping on id or code, with the task count sized by ``visits``."""

    def join_codes(
        visits_df: DataFrame, codes_df: DataFrame, groups: Groups
    ) -> DataFrame:
        return groups.lookup(groups.deal(visits_df), groups.deal(codes_df))

    return run_per_key(join_key, [visits, codes], join_codes, sized_by=[visits])


def _assign_new_subject_codes(
    visits: DataFrame, codes: StoredTable, release_number: int
) -> None:
    """Assign codes to new participants by hashing ids with a random, unstored per-call salt."""
    participants = visits.select("participant_id").distinct()
    new_participants = participants.join(codes.read(), "participant_id", "left_anti")
    code = F.sha2(F.concat(F.lit(uuid4().hex), "participant_id"), 256).substr(1, 32)
    codes.put(
        new_participants.withColumns(
            {"subject_code": code, "first_release": F.lit(release_number)}
        )
    )
