"""Match specimens to the shots of the participant identified on the specimen label."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.numbers import days_between
from cohortline.functions.records import shot_sort_key
from cohortline.operators.asof import join_asof
from cohortline.operators.frames import union_by_name
from cohortline.operators.groups import Groups
from cohortline.operators.skew import run_per_key
from cohortline.plans.samples import vials
from cohortline.plans.vaccination.shots import submitted_shots
from cohortline.sources.study import Study

# Baseline and response windows for serum collection, in days from a shot (bounds inclusive).
BASELINE_DAYS = 30
RESPONSE_DAYS = (14, 60)
IDEAL_RESPONSE_DAY = 28


def label_specimens_with_doses(study: Study) -> DataFrame:
    """As-of join valid specimens to their previous and next shots. Same-day shots count as next."""
    specimens = vials.get_valid_specimens(study).select(
        "participant_id", "raw_day", "specimen_id"
    )

    def join_adjacent_shots(
        specimens: DataFrame, shots: DataFrame, people: Groups
    ) -> DataFrame:
        preferred_shot = F.min(shot_sort_key()).alias("shot")
        daily_shots = shots.groupBy("participant_id", "raw_day").agg(preferred_shot)
        return join_asof(
            specimens, daily_shots, people, on="raw_day", ties_come_before=False
        )

    specimens_with_shots = run_per_key(
        "participant_id",
        [specimens, submitted_shots(study)],
        join_adjacent_shots,
        sized_by=[study.biospecimens],
    )
    return specimens_with_shots.select(
        "specimen_id",
        "before.shot.dose_status",
        "before.shot.vaccine_type",
        days_between("before.raw_day", "raw_day").alias("days_since_dose"),
        days_between("raw_day", "after.raw_day").alias("days_to_next_dose"),
    )


def get_usable_serum(study: Study) -> DataFrame:
    """Return valid serum specimens with at least one valid vial received by the central store."""
    aliquots = vials.with_receipts_by_specimen(vials.get_valid_aliquots(study), study)
    received_specimen_ids = (
        aliquots.filter(F.isnotnull("received_at")).select("specimen_id").distinct()
    )
    serum = vials.get_valid_specimens(study).filter(vials.is_serum("specimen_type"))
    return serum.join(received_specimen_ids, "specimen_id", "left_semi")


def pair_serum_around_doses(study: Study) -> DataFrame:
    """Pair each shot with its latest usable baseline serum and its best response serum.

    Shots and specimens are first aggregated to one row per participant and day, so a shot's
    response window contains at most one candidate per day.
    """
    shots = submitted_shots(study).select(
        "participant_id", "raw_day", F.lit(True).alias("is_shot")
    )
    serum = get_usable_serum(study).select("participant_id", "raw_day", "specimen_id")
    daily_events = (
        union_by_name([shots, serum])
        .dropna(subset=["participant_id", "raw_day"])
        .groupBy("participant_id", F.col("raw_day").cast("bigint").alias("day"))
        .agg(
            F.bool_or("is_shot").alias("is_shot"),
            F.min("specimen_id").alias("specimen_id"),
        )
    )
    day_window = Window.partitionBy("participant_id").orderBy("day")
    specimen = F.when(F.col("specimen_id").isNotNull(), F.struct("day", "specimen_id"))
    baseline = F.last(specimen, ignorenulls=True).over(
        day_window.rangeBetween(-BASELINE_DAYS, 0)
    )
    candidates = F.collect_list(specimen).over(day_window.rangeBetween(*RESPONSE_DAYS))
    serum_pairs = (
        daily_events.withColumns({"before": baseline, "candidates": candidates})
        .filter("is_shot")
        .withColumn("next_shot_day", F.lead("day").over(day_window))
        .withColumn("after", F.array_min(F.transform("candidates", _response_sort_key)))
    )
    return serum_pairs.filter(
        F.col("before").isNotNull() & F.col("after").isNotNull()
    ).select(
        "participant_id",
        F.col("day").cast("int").alias("shot_day"),
        F.col("before.specimen_id").alias("before_specimen"),
        days_between("before.day", "day").cast("int").alias("days_before"),
        F.col("after.specimen_id").alias("after_specimen"),
        days_between("day", "after.day").cast("int").alias("days_after"),
    )


def _response_sort_key(candidate: Column) -> Column:
    """Return a sort key by distance from the ideal day; null if collected after the next shot."""
    day = candidate["day"]
    next_shot_day = F.col("next_shot_day")
    days_from_ideal = F.abs(day - F.col("day") - IDEAL_RESPONSE_DAY)
    sort_key = F.struct(
        days_from_ideal, day.alias("day"), candidate["specimen_id"].alias("specimen_id")
    )
    return F.when(next_shot_day.isNull() | (day <= next_shot_day), sort_key)


def doses_around_specimen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid specimen with its previous and next shots, with no limit on the gap."""
    return label_specimens_with_doses(Study.read(spark, data_dir))


def paired_dose_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored baseline and follow-up serum for each shot, to measure vaccine response."""
    return pair_serum_around_doses(Study.read(spark, data_dir))
