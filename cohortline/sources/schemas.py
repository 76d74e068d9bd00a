"""Schemas and keys of the input tables and published output tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSchema:
    """A table's name, columns with their Spark types, and optional unique key.

    A table without a key can set ``looked_up_by`` to the column used to look up stored rows.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    looked_up_by: str | None = None

    @property
    def arranged_by(self) -> tuple[str, ...]:
        """The columns used to bucket and sort the stored table, if any."""
        return self.key or ((self.looked_up_by,) if self.looked_up_by else ())

    @property
    def lookup_column(self) -> str | None:
        """The column that supports efficient lookups on the stored table, if any."""
        return self.key[0] if self.key else self.looked_up_by

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Select and cast the schema's columns in order, then append ``extra_columns``."""
        schema_columns = [
            F.col(name).cast(data_type) for name, data_type in self.columns.items()
        ]
        return df.select(*schema_columns, *extra_columns)

    def from_records(
        self, spark: SparkSession, records: Sequence[Mapping[str, object]]
    ) -> DataFrame:
        """Build a small DataFrame from literal records, filling missing columns with null."""
        row_structs = [
            F.struct(*[F.lit(record.get(name)).alias(name) for name in self.columns])
            for record in records
        ]
        return self.conform(
            spark.range(1, numPartitions=1).select(F.inline(F.array(*row_structs)))
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema."""
        return self.from_records(spark, [{}]).limit(0)


PARTICIPANTS = TableSchema(
    "participants",
    {"participant_id": "string", "anchor_date": "date"},
    key=("participant_id",),
)
ACCRUAL_PARTICIPANTS = TableSchema(
    "accrual_participants",
    {"participant_id": "string", "anchor_date": "date"},
    key=("participant_id",),
)
VISIT_OFFSETS = TableSchema(
    "visit_offsets",
    {"participant_id": "string", "offset_value": "int"},
    key=("participant_id",),
)
SUBMITTED_VISITS = TableSchema(
    "submitted_visits",
    {
        "visit_id": "string",
        "participant_id": "string",
        "visit_number": "int",
        "raw_day": "int",
        "cohort": "string",
        "classification": "string",
        "loaded_at": "timestamp_ntz",
    },
    key=("visit_id",),
)
ACCRUAL_VISITS = TableSchema(
    "accrual_visits",
    {
        "participant_id": "string",
        "visit_number": "int",
        "study_day": "int",
        "cohort": "string",
        "site_cohort": "string",
        "serum_plan_text": "string",
        "pbmc_plan_text": "string",
        "loaded_at": "timestamp_ntz",
    },
    looked_up_by="participant_id",
)
SUBMITTED_DOSES = TableSchema(
    "submitted_doses",
    {
        "participant_id": "string",
        "dose_status": "string",
        "vaccine_type": "string",
        "raw_day": "int",
        "dose_comment": "string",
        "loaded_at": "timestamp_ntz",
    },
    looked_up_by="participant_id",
)
ACCRUAL_DOSES = TableSchema(
    "accrual_doses",
    {
        "participant_id": "string",
        "visit_number": "int",
        "dose_status": "string",
        "vaccine_type": "string",
        "study_day_text": "string",
        "loaded_at": "timestamp_ntz",
    },
    looked_up_by="participant_id",
)
TEST_REPORTS = TableSchema(
    "test_reports",
    {
        "visit_id": "string",
        "test_status": "string",
        "breakthrough": "string",
        "raw_day_text": "string",
        "loaded_at": "timestamp_ntz",
    },
    looked_up_by="visit_id",
)
BIOSPECIMENS = TableSchema(
    "biospecimens",
    {
        "specimen_id": "string",
        "visit_id": "string",
        "participant_id": "string",
        "specimen_type": "string",
        "raw_day": "int",
        "specimen_comment": "string",
        "loaded_at": "timestamp_ntz",
    },
    key=("specimen_id",),
)
ALIQUOTS = TableSchema(
    "aliquots",
    {
        "aliquot_id": "string",
        "specimen_id": "string",
        "aliquot_volume": "decimal(18,4)",
        "aliquot_comment": "string",
        "loaded_at": "timestamp_ntz",
    },
    key=("aliquot_id",),
)
VIAL_RECEIPTS = TableSchema(
    "vial_receipts",
    {
        "current_label": "string",
        "material_type": "string",
        "received_volume": "decimal(18,4)",
        "vial_status": "string",
        "loaded_at": "timestamp_ntz",
    },
    key=("current_label",),
)

INPUT_TABLES = {
    schema.name: schema
    for schema in (
        PARTICIPANTS,
        ACCRUAL_PARTICIPANTS,
        VISIT_OFFSETS,
        SUBMITTED_VISITS,
        ACCRUAL_VISITS,
        SUBMITTED_DOSES,
        ACCRUAL_DOSES,
        TEST_REPORTS,
        BIOSPECIMENS,
        ALIQUOTS,
        VIAL_RECEIPTS,
    )
}

TIMELINE = TableSchema(
    "visit_vaccination_timeline",
    {
        "participant_id": "string",
        "visit_index": "int",
        "cohort": "string",
        "accrual_visit_number": "int",
        "visit_id": "string",
        "study_day": "int",
        "dose_status": "string",
        "vaccine_type": "string",
        "days_since_dose": "int",
        "data_status": "string",
    },
    key=("participant_id", "visit_index"),
)
SAMPLE_COLLECTION = TableSchema(
    "sample_collection",
    {
        "participant_id": "string",
        "visit_index": "int",
        "event_date": "date",
        "serum_planned": "double",
        "serum_submitted": "double",
        "serum_received": "double",
        "pbmc_planned": "double",
        "pbmc_submitted": "double",
        "pbmc_received": "double",
    },
    key=("participant_id", "visit_index"),
)
DATA_ISSUES = TableSchema(
    "data_issue_report", {"participant_id": "string", "issue": "string"}
)
