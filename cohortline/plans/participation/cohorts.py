"""Cohort membership as reported by the accrual feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import is_distinct_from
from cohortline.functions.records import has_cohort
from cohortline.operators.frames import get_shuffle_partitions
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import following, previous, running_sum
from cohortline.plans.per_participant import run_per_participant
from cohortline.sources.study import Study
from cohortline.vocabulary import COHORT_SEPARATOR, NO_COHORT


def compute_cohort_overlap(study: Study) -> DataFrame:
    """Compute shared member counts and Jaccard index per cohort pair; self-pairs give cohort sizes.

    Participants are pre-aggregated by their set of cohorts, so pairs are generated once per
    distinct set rather than per participant. Repartitioning spreads a set's pairs across tasks.
    """
    cohort_name = F.explode(F.split("cohort", f"[{COHORT_SEPARATOR}]"))
    cohort_sets = (
        study.accrual_visits.select("participant_id", cohort_name.alias("name"))
        .withColumn("name", F.lower(F.trim("name")))
        .filter(~F.col("name").isin("", NO_COHORT.lower()))
        .groupBy("participant_id")
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
        .groupBy("names")
        .count()
    )
    remaining_names = F.slice("names", F.col("place") + 1, F.size("names"))
    pairs = (
        cohort_sets.select("*", F.posexplode("names").alias("place", "cohort_a"))
        .repartition(get_shuffle_partitions(cohort_sets))
        .withColumn("cohort_b", F.explode(remaining_names))
        .groupBy("cohort_a", "cohort_b")
        .agg(F.sum("count").alias("members"))
    )
    # A cohort's self-pair always has its highest count, so the window max is the cohort size.
    size_a, size_b = (
        F.max("members").over(Window.partitionBy(column))
        for column in ("cohort_a", "cohort_b")
    )
    return pairs.withColumn(
        "jaccard", F.col("members") / (size_a + size_b - F.col("members"))
    )


def build_cohort_spells(study: Study, people: Groups) -> DataFrame:
    """Return one row per spell: a participant's run of consecutive visits in the same cohort."""
    visits = (
        study.accrual_visits.filter(has_cohort())
        .groupBy("participant_id", "visit_number")
        .agg(F.max("cohort").alias("cohort"))
    )
    history = (
        people.sort(visits, ["visit_number"])
        .add(earlier_cohort=previous("cohort"), later_cohort=following("cohort"))
        .add(
            spell_number=running_sum(
                is_distinct_from("cohort", "earlier_cohort").cast("int")
            )
        )
    )
    spell_number = F.col("spell_number").cast("int").alias("spell_number")
    return history.rows.groupBy("participant_id", spell_number, "cohort").agg(
        F.min("visit_number").alias("first_visit"),
        F.max("visit_number").alias("last_visit"),
        F.bool_or(F.isnull("later_cohort")).alias("is_current"),
    )


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member counts per cohort and cohort pair, including secondary cohorts."""
    return compute_cohort_overlap(Study.read(spark, data_dir))


def cohort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each participant's accrual cohort history, which the cohort repair does not keep."""
    return run_per_participant(
        Study.read(spark, data_dir), build_cohort_spells, ["accrual_visits"]
    )
