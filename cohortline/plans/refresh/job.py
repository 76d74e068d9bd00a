"""Full refresh job: repair the master data, rebuild and upsert both results, and write a summary."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortline.parallel import run_concurrently
from cohortline.plans.per_participant import with_heavy_participants
from cohortline.plans.quality.issues import find_issues
from cohortline.plans.refresh.master_tables import (
    MASTER_TABLES,
    store_changes,
    merge_stored_repairs,
)
from cohortline.plans.samples.collection import build_sample_collection
from cohortline.plans.timeline.build import build_timeline
from cohortline.plans.timeline.events import EVENT_TABLES
from cohortline.sources.schemas import (
    DATA_ISSUES,
    SAMPLE_COLLECTION,
    TIMELINE,
    TableSchema,
)
from cohortline.sources.scratch import scratch_scope
from cohortline.sources.store import Store
from cohortline.sources.study import Study
from cohortline.vocabulary import ALL

logger = logging.getLogger(__name__)

RUN_SUMMARY = TableSchema(
    "run_summary",
    {
        "run_number": "int",
        "table_name": "string",
        "status": "string",
        "inserted": "bigint",
        "updated": "bigint",
        "total_rows": "bigint",
        "error_text": "string",
        "run_failed": "boolean",
    },
)

# Per-table run statuses. A table is skipped if an upstream dependency failed.
STORED = "stored"
FAILED = "failed"
SKIPPED = "skipped"

REFRESHED_TABLES = (*MASTER_TABLES, TIMELINE, SAMPLE_COLLECTION)


class RefreshError(RuntimeError):
    """Raised when a run fails to write one or more tables. ``errors`` maps tables to exceptions."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(
            "\n".join(
                f"{name}: {_format_error(errors[name])}" for name in sorted(errors)
            )
        )
        self.errors = errors


def run_refresh(
    spark: SparkSession, data_dir: str, store_dir: str, resume: bool = False
) -> DataFrame:
    """Refresh the store at ``store_dir`` from the Parquet tables in ``data_dir``."""
    return refresh(Study.read(spark, data_dir), Store(spark, store_dir), resume)


def refresh(study: Study, store: Store, resume: bool = False) -> DataFrame:
    """Refresh a store from a study, and return this run's row counts per table.

    A failed write does not block independent tables. Each table's outcome is appended to
    ``run_summary``, and then a ``RefreshError`` is raised if there were errors.

    Each table write is atomic and idempotent, so an interrupted run can safely be restarted.
    ``resume`` skips the tables that run already wrote, which is only correct if the input has not
    changed since.
    """
    summary = store.table(RUN_SUMMARY)
    run_number = summary.latest().notes.get("run_number", 0) + 1
    run = _RunAttempt(store, run_number, resume)
    with scratch_scope():
        run.attempt(ALL, partial(run.store_tables, study))
    outcomes = RUN_SUMMARY.from_records(store.spark, run.outcomes())
    version = summary.put(outcomes, {"run_number": run_number})
    if run.errors:
        raise RefreshError(run.errors) from next(iter(run.errors.values()))
    return summary.written_rows(version).drop("status", "error_text", "run_failed")


class _RunAttempt:
    """One attempt at a numbered run. Each table's commit metadata records the last run to write it."""

    def __init__(self, store: Store, number: int, resume: bool):
        self.errors: dict[str, Exception] = {}
        self._store = store
        self._number = number
        self._resume = resume

    def attempt(self, name: str, job: Callable[[], object]) -> None:
        """Run a job, logging any exception and recording it under ``name``."""
        try:
            job()
        except Exception as error:
            logger.error(
                "run %d could not store %s: %s",
                self._number,
                name,
                _format_error(error),
            )
            self.errors[name] = error

    def store_tables(self, source_study: Study) -> None:
        """Write the repaired master tables, then build and write the results from them."""
        store = self._store
        metadata = {"run_number": self._number}
        source_study = with_heavy_participants(
            source_study, [*EVENT_TABLES, "test_reports"]
        )
        repair = partial(
            store_changes,
            merge_stored_repairs(source_study, store),
            store,
            notes=metadata,
        )
        self._write([(schema, partial(repair, schema)) for schema in MASTER_TABLES])
        if self.errors:
            return
        master_dfs = {
            schema.name: store.table(schema).read() for schema in MASTER_TABLES
        }
        study = source_study.with_tables(**master_dfs)
        timeline, samples, issues = map(
            store.table, (TIMELINE, SAMPLE_COLLECTION, DATA_ISSUES)
        )

        def build_samples() -> DataFrame:
            # Keys are already unique, so partial aggregation before the shuffle would only add a sort.
            return build_sample_collection(study).repartition(*SAMPLE_COLLECTION.key)

        self._write(
            [
                (TIMELINE, lambda: timeline.upsert(build_timeline(study), metadata)),
                (SAMPLE_COLLECTION, lambda: samples.upsert(build_samples(), metadata)),
                (DATA_ISSUES, lambda: issues.replace(find_issues(study), metadata)),
            ]
        )

    def outcomes(self) -> list[dict[str, object]]:
        """Return a summary record for each master and result table, and for any other failure."""
        jobs = [partial(self._outcome, schema) for schema in REFRESHED_TABLES]
        table_names = [schema.name for schema in REFRESHED_TABLES]
        outcomes = dict(zip(table_names, run_concurrently(self._store.spark, jobs)))
        for name, error in self.errors.items():
            outcomes.setdefault(name, {}).update(
                status=FAILED, error_text=_format_error(error)
            )
        run_fields = {"run_number": self._number, "run_failed": bool(self.errors)}
        return [
            {**run_fields, "table_name": name, **outcome}
            for name, outcome in outcomes.items()
        ]

    def _write(self, jobs: list[tuple[TableSchema, Callable[[], object]]]) -> None:
        attempts = [
            partial(self.attempt, schema.name, job)
            for schema, job in jobs
            if not (self._resume and self._has_written(schema))
        ]
        run_concurrently(self._store.spark, attempts)

    def _outcome(self, schema: TableSchema) -> dict[str, object]:
        table = self._store.table(schema)
        is_written = self._has_written(schema)
        version = table.latest()
        return {
            "status": STORED if is_written else SKIPPED,
            "inserted": version.inserted if is_written else 0,
            "updated": version.updated if is_written else 0,
            "total_rows": table.count(version),
        }

    def _has_written(self, schema: TableSchema) -> bool:
        return (
            self._store.table(schema).latest().notes.get("run_number") == self._number
        )


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
