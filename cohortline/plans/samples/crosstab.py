"""Vial counts per visit and specimen type, attached to each vial row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.operators.copies import repeat_rows
from cohortline.operators.groups import Groups
from cohortline.operators.skew import run_per_key
from cohortline.plans.samples.vials import get_valid_aliquots, get_valid_specimens
from cohortline.sources.scratch import materialize
from cohortline.sources.study import Study


def count_vials_by_specimen(study: Study) -> DataFrame:
    """Count valid ``vials`` per valid specimen with a visit id, defaulting to 1 if it has none."""
    vial_counts = (
        get_valid_aliquots(study)
        .groupBy("specimen_id")
        .agg(F.count("*").alias("vials"))
    )
    specimens = get_valid_specimens(study).filter(F.col("visit_id").isNotNull())
    return specimens.join(vial_counts, "specimen_id", "left").select(
        "visit_id",
        "participant_id",
        "raw_day",
        "specimen_type",
        fill_null("vials", 1).alias("vials"),
    )


def counts_by_type() -> dict[str, Column]:
    """Return aggregates that sum ``vials`` by exact specimen type, giving null if no rows match."""
    specimen_type = F.col("specimen_type")
    conditions = {
        "serum_count": specimen_type == "Serum",
        "pbmc_count": specimen_type == "PBMC",
        "other_count": ~specimen_type.isin("Serum", "PBMC"),
    }
    return {
        name: F.sum(F.when(condition, F.col("vials")))
        for name, condition in conditions.items()
    }


def tabulate_vials(study: Study) -> DataFrame:
    """Return one row per valid vial with its visit's counts, excluding visits with no counts."""
    counts = counts_by_type()

    def add_counts(specimens: DataFrame, visit_groups: Groups) -> DataFrame:
        return visit_groups.totals(specimens, **counts)

    specimens = run_per_key(
        "visit_id", [materialize(count_vials_by_specimen(study))], add_counts
    )
    with_counts = specimens.filter(F.coalesce(*counts).isNotNull())
    return repeat_rows(with_counts, "vials").select(
        "visit_id", "participant_id", "raw_day", *counts
    )


def pivot_specimen_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot valid vial counts by specimen type, one row per visit with a non-null specimen type."""
    specimens = count_vials_by_specimen(Study.read(spark, data_dir)).dropna(
        subset="specimen_type"
    )
    counts = [count.alias(name) for name, count in counts_by_type().items()]
    return specimens.groupBy("visit_id").agg(*counts)


def specimen_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vial's participant and day with its visit's counts by specimen type."""
    return tabulate_vials(Study.read(spark, data_dir))
