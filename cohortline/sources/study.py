"""The study's input tables, bundled into one object that is passed to every plan."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.dates import timestamp_ntz_literal
from cohortline.functions.text import extract_participant_id
from cohortline.operators.frames import union_by_name
from cohortline.operators.skew import HeavyKeys, KeyCounts, KeyFilter, tasks_for
from cohortline.sources.schemas import INPUT_TABLES

# These tables link to a participant only through a visit, regardless of the ID in their labels.
SAMPLE_TABLES = ("biospecimens", "aliquots", "vial_receipts")


def participant_id_column(table_name: str) -> Column:
    """Return the participant ID expression for the given table."""
    return (
        extract_participant_id("visit_id")
        if table_name == "test_reports"
        else F.col("participant_id")
    )


@dataclass(frozen=True)
class StorageLayout:
    """Physical layout hints for a study's tables. They affect query plans, never results."""

    rows_by_participant: KeyCounts | None = None
    vials_beside_receipts: bool = False
    sorted_by_id: bool = False
    rows_by_table: Mapping[str, int | None] = field(default_factory=dict)


def _table_property(name: str) -> property:
    return property(lambda study: study.table(name), doc=f"The {name} table.")


class Study:
    """The eleven input tables, each loaded lazily on first use.

    ``load_table`` maps a table name to a DataFrame, so ``Study(spark.table)`` reads from a catalog.
    If ``heavy_participants`` is given, plans skip detecting skewed participant keys.
    """

    participants = _table_property("participants")
    accrual_participants = _table_property("accrual_participants")
    visit_offsets = _table_property("visit_offsets")
    submitted_visits = _table_property("submitted_visits")
    accrual_visits = _table_property("accrual_visits")
    submitted_doses = _table_property("submitted_doses")
    accrual_doses = _table_property("accrual_doses")
    test_reports = _table_property("test_reports")
    biospecimens = _table_property("biospecimens")
    aliquots = _table_property("aliquots")
    vial_receipts = _table_property("vial_receipts")

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        heavy_participants: HeavyKeys | None = None,
        layout: StorageLayout = StorageLayout(),
    ):
        self.heavy_participants = heavy_participants
        self.layout = layout
        self._open_table = cache(load_table)
        self._opening = RLock()
        self._rows = dict(layout.rows_by_table)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Study:
        """Read each table from ``<data_dir>/<name>.parquet`` with its declared schema."""

        def load_table(name: str) -> DataFrame:
            return spark.read.schema(INPUT_TABLES[name].ddl).parquet(
                f"{data_dir}/{name}.parquet"
            )

        return cls(load_table)

    def table(self, name: str) -> DataFrame:
        """Return an input table by name, loading it only once even across concurrent jobs."""
        with self._opening:
            return self._open_table(name)

    def tasks_for(self, *names: str) -> int | None:
        """Return the task count for the largest named table, or None if the default is enough.

        Row counts missing from the layout are computed in a single job and cached.
        """
        uncounted = [name for name in names if self._rows.get(name) is None]
        if uncounted:
            df = union_by_name(
                self.table(name).select(F.lit(name).alias("source"))
                for name in uncounted
            )
            row_counts = dict(df.groupBy("source").count().collect())
            self._rows.update({name: row_counts.get(name, 0) for name in uncounted})
        largest = max(names, key=self._rows.get)
        return tasks_for(self.table(largest), self._rows[largest])

    def with_tables(self, **overrides: DataFrame) -> Study:
        """Return a copy of this study with the given tables replaced."""

        def load_table(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self.table(name)

        return Study(load_table, self.heavy_participants, self.layout)

    def loaded_before(self, cutoff: datetime) -> Study:
        """Return the study as loaded before ``cutoff``, filtering only tables with load times."""

        def load_table(name: str) -> DataFrame:
            if "loaded_at" not in INPUT_TABLES[name].columns:
                return self.table(name)
            return self.table(name).filter(
                F.col("loaded_at") < timestamp_ntz_literal(cutoff)
            )

        return Study(load_table, layout=self.layout)

    def narrowed(self, key_filter: KeyFilter) -> Study:
        """Return the study with ``key_filter(df, participant_id)`` applied to non-sample tables."""

        def load_table(name: str) -> DataFrame:
            df = self.table(name)
            return (
                df
                if name in SAMPLE_TABLES
                else key_filter(df, participant_id_column(name))
            )

        return Study(load_table, layout=self.layout)
