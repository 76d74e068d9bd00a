"""Vaccination and infection history before each visit, used to group the visit's samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import first_matching_label
from cohortline.functions.numbers import days_between
from cohortline.operators.frames import union_by_name
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import previous, running_sum
from cohortline.plans.infections.episodes import DAYS_TO_PROTECTION, find_episodes
from cohortline.plans.per_participant import run_per_participant
from cohortline.plans.vaccination.courses import completes_series
from cohortline.plans.vaccination.shots import submitted_shots
from cohortline.sources.study import Study


def compute_prior_exposures(study: Study, people: Groups) -> DataFrame:
    """Summarize shot days and infections strictly before each dated visit of a known participant.

    Visits and exposures are unioned into one timeline and scanned once, avoiding a range join.
    """
    day = F.col("raw_day")
    is_visit = F.isnotnull("visit_id")
    is_shot = F.isnotnull("completes")
    is_infection = F.isnotnull("episode_number")
    visits = study.submitted_visits.select(
        "visit_id", "participant_id", "raw_day"
    ).dropna()
    shots_by_day = (
        submitted_shots(study)
        .dropna(subset="raw_day")
        .groupBy("participant_id", "raw_day")
    )
    shots = shots_by_day.agg(F.bool_or(completes_series()).alias("completes"))
    infections = find_episodes(study).select(
        "participant_id", F.col("start_day").alias("raw_day"), "episode_number"
    )
    events = people.totals(
        union_by_name([visits, shots, infections]),
        first_shot=F.min(F.when(is_shot, day)),
        first_infection=F.min(F.when(is_infection, day)),
        completed_day=F.min(F.when(F.col("completes"), day)),
    )
    is_protected = days_between("completed_day", day) >= DAYS_TO_PROTECTION
    history = people.sort(events, [day, is_visit.desc()]).add(
        shots=running_sum(is_shot.cast("int")),
        infections=running_sum(is_infection.cast("int")),
        shot=previous(F.when(is_shot, day)),
        infection=previous(F.when(is_infection, day)),
        breakthrough=previous(F.when(is_infection & is_protected, day)),
    )
    exposure_rules = {
        "none": F.col("shots") + F.col("infections") == 0,
        "vaccinated": F.col("infections") == 0,
        "infected": F.col("shots") == 0,
        "vaccinated_then_infected": F.col("first_shot") < F.col("first_infection"),
    }
    last_event_cols = ("shot", "infection", "breakthrough")
    return history.rows.filter(is_visit).select(
        "visit_id",
        "participant_id",
        first_matching_label(exposure_rules, default="infected_then_vaccinated").alias(
            "exposure"
        ),
        "shots",
        "infections",
        *[
            days_between(name, day).alias(f"days_since_{name}")
            for name in last_event_cols
        ],
    )


def label_exposures(study: Study) -> DataFrame:
    """Label each submitted visit by exposure, or as unknown if its participant or day is null."""
    incomplete_visits = study.submitted_visits.filter(
        F.isnull("participant_id") | F.isnull("raw_day")
    )
    return union_by_name(
        [
            run_per_participant(
                study, compute_prior_exposures, ["submitted_visits", "submitted_doses"]
            ),
            incomplete_visits.select(
                "visit_id", "participant_id", F.lit("unknown").alias("exposure")
            ),
        ]
    )


def visit_exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted visit with its prior shots and infections, and which came first."""
    return label_exposures(Study.read(spark, data_dir))
