"""Parsing of the quantities that sites plan to send, which the accrual feed stores as text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.functions.numbers import is_invalid_number, parse_number
from cohortline.sources.schemas import ACCRUAL_VISITS, TableSchema
from cohortline.sources.store import Store
from cohortline.sources.study import Study
from cohortline.vocabulary import UNKNOWN_QUANTITY

QUARANTINED_ACCRUAL_VISITS = TableSchema(
    "quarantined_accrual_visits", ACCRUAL_VISITS.columns
)


def has_unparseable_plan() -> Column:
    """Check whether either planned quantity of an accrual visit fails to parse."""
    return is_invalid_number("serum_plan_text") | is_invalid_number("pbmc_plan_text")


def parse_planned_quantities(study: Study) -> DataFrame:
    """Return each visit's maximum parseable planned quantities and total and bad report counts."""

    def max_planned_quantity(text_col: str) -> Column:
        return fill_null(F.max(parse_number(text_col)), UNKNOWN_QUANTITY)

    return study.accrual_visits.groupBy("participant_id", "visit_number").agg(
        max_planned_quantity("serum_plan_text").alias("serum_planned"),
        max_planned_quantity("pbmc_plan_text").alias("pbmc_planned"),
        F.count("*").alias("reports"),
        F.count_if(has_unparseable_plan()).alias("bad_reports"),
    )


def clean_planned_quantities(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse planned quantities as numbers and write unparseable reports to a quarantine table."""
    study = Study.read(spark, data_dir)
    quarantine = Store(spark, store_dir).table(QUARANTINED_ACCRUAL_VISITS)
    quarantine.replace(study.accrual_visits.filter(has_unparseable_plan()))
    return parse_planned_quantities(study)
