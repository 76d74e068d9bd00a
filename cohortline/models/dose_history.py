"""Reconcile conflicting reports from both feeds into one vaccination history per participant.

Reports are normalized and aggregated into claims (a dose status on a given day), each scored by
its supporting evidence. A participant's claims are then selected greedily by score, skipping any
that conflicts with one already selected. A participant has at most one claim per status and day,
and at most one shot per status is kept. Rejected claims are stored with a rejection reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline import vocabulary as terms
from cohortline.functions.columns import first_matching_label, fill_null
from cohortline.functions.numbers import days_between, floor_day, parse_number
from cohortline.functions.records import is_shot, is_void_dose
from cohortline.operators.frames import union_by_name
from cohortline.plans.master_data.offsets import compute_offsets
from cohortline.plans.vaccination.courses import MIN_DAYS_BETWEEN_SHOTS
from cohortline.sources.schemas import TableSchema
from cohortline.sources.scratch import materialize
from cohortline.sources.store import Store
from cohortline.sources.study import Study

# A step is a shot's position in a vaccination course: single-dose series, dose n, then booster n.
# Step 0 means that the status does not map to a position.
SINGLE_DOSE, FIRST_DOSE, SECOND_DOSE = 1, 2, 3
BOOSTER_STEP_OFFSET = 1_000

_NUMBERED_STATUS_PATTERN = r"^(dose|booster) ([1-9]\d{0,2})( of \d+)?\z"

# Candidate steps, in chronological order, for a shot without a reliable status.
STANDARD_DOSE_SEQUENCE = (
    FIRST_DOSE,
    SECOND_DOSE,
    BOOSTER_STEP_OFFSET + 1,
    BOOSTER_STEP_OFFSET + 2,
)

REJECTED_CLAIMS = TableSchema(
    "rejected_dose_claims",
    {
        "participant_id": "string",
        "dose_status": "string",
        "study_day": "bigint",
        "reports": "bigint",
        "reason": "string",
    },
)

# Lowercase values that are treated as a missing product.
MISSING_PRODUCT_VALUES = ("", "n/a", "unknown", "don't recall")

# Claim scoring weights. Duplicates within a feed do not increase the score.
SUBMITTED_SCORE = 3
ACCRUAL_SCORE = 2
NONSTANDARD_STATUS_PENALTY = 2
RELABELLED_PENALTY = 4
AFTER_REPORT_PENALTY = 2

# Visit days differ between feeds by up to this much, so a shot may appear to postdate its report.
REPORT_TOLERANCE_DAYS = 7


def aggregate_claims(study: Study) -> DataFrame:
    """Aggregate reports to one row per participant, step and day (null for undated reports)."""
    submitted = _get_distinct_shots(
        study.submitted_doses.filter(~is_void_dose()), "raw_day"
    )
    submitted = submitted.join(
        compute_offsets(study), "participant_id", "left"
    ).withColumns(
        {"day": days_between("offset_value", "raw_day"), "is_submitted": F.lit(True)}
    )
    visit_days = study.accrual_visits.groupBy("participant_id", "visit_number").agg(
        F.max("study_day").alias("told_on")
    )
    accrual_day = floor_day(parse_number("study_day_text")).alias("day")
    accrual = (
        _get_distinct_shots(study.accrual_doses, accrual_day, "visit_number")
        .join(visit_days, ["participant_id", "visit_number"], "left")
        .withColumn("is_submitted", F.lit(False))
    )
    product_candidate = F.when(
        F.col("product").isNotNull(), F.struct("is_submitted", "product")
    )
    claims = (
        union_by_name([submitted, accrual])
        .groupBy("participant_id", "step", F.col("day").cast("bigint").alias("day"))
        .agg(
            F.bool_or("is_submitted").alias("in_submitted"),
            F.bool_or(~F.col("is_submitted")).alias("in_accrual"),
            F.bool_and("is_odd").alias("has_odd_status"),
            F.max(product_candidate).alias("named"),
            F.min("told_on").cast("bigint").alias("told_on"),
            F.sum("count").alias("reports"),
        )
    )
    step_window = Window.partitionBy("participant_id", "step")
    preceding_window = step_window.orderBy("day").rangeBetween(
        Window.unboundedPreceding, -MIN_DAYS_BETWEEN_SHOTS
    )
    is_dated = F.col("day").isNotNull()
    repeated_in_feed = [
        F.col(feed) & F.bool_or(F.col(feed) & is_dated).over(preceding_window)
        for feed in ("in_submitted", "in_accrual")
    ]
    return claims.withColumns(
        {
            "product": F.coalesce("named", F.max("named").over(step_window))["product"],
            "told_on": F.coalesce("told_on", F.max("told_on").over(step_window)),
            "repeats_status": fill_null(
                repeated_in_feed[0] | repeated_in_feed[1], False
            ),
        }
    ).drop("named")


def resolve_histories(claims: DataFrame) -> DataFrame:
    """Resolve claims into consistent histories: one row per participant and shot, with provenance.

    If all reports of a shot are undated, its day is imputed from the nearest accepted shot and the
    study's median dose spacing, falling back to the day of the visit at which it was reported.
    """
    candidates = claims.select(
        "participant_id", F.explode(_claim_interpretations()).alias("option")
    )
    ranked = F.sort_array(F.collect_list("option"))
    dated = F.filter(ranked, lambda candidate: candidate["day"].isNotNull())
    undated = F.filter(ranked, lambda candidate: candidate["day"].isNull())
    histories = materialize(
        candidates.groupBy("participant_id").agg(
            F.aggregate(dated, F.slice(dated, 1, 0), _append_if_consistent).alias(
                "shots"
            ),
            undated.alias("undated"),
        )
    )
    schedule = _median_dose_schedule(histories)
    all_shots = F.aggregate(
        "undated",
        "shots",
        lambda shots, claim: _append_if_consistent(
            shots, _with_estimated_day(claim, shots, schedule)
        ),
    )
    sorted_shots = F.array_sort(
        all_shots, lambda left, right: left["step"] - right["step"]
    )
    shots = histories.select(
        "participant_id", F.posexplode(sorted_shots).alias("earlier", "shot")
    )
    return shots.select(
        "participant_id",
        (F.col("earlier") + 1).alias("shot_number"),
        _step_to_status(F.col("shot.step")).alias("dose_status"),
        F.col("shot.day").try_cast("int").alias("study_day"),
        F.col("shot.product").alias("vaccine_type"),
        "shot.day_source",
        "shot.relabelled",
        "shot.reports",
        "shot.claim",
    )


def find_rejected_claims(claims: DataFrame, shots: DataFrame) -> DataFrame:
    """Return the claims not used in any resolved history, with a rejection reason."""
    keyed_claims = claims.withColumns(
        {"claim": _claim_struct(), "dose_status": _step_to_status(F.col("step"))}
    )
    rejected = keyed_claims.join(shots, ["participant_id", "claim"], "left_anti")
    accepted = shots.select(
        "participant_id", "dose_status", F.lit(True).alias("is_kept")
    )
    reasons = {
        "names_no_shot": F.isnull("dose_status"),
        "better_report_kept": F.col("is_kept"),
    }
    reason = first_matching_label(reasons, default="contradicts_history")
    joined = rejected.join(accepted, ["participant_id", "dose_status"], "left")
    return joined.withColumns({"study_day": F.col("day"), "reason": reason})


def _claim_struct() -> Column:
    return F.struct("step", "day")


def _status_to_step(status: Column) -> Column:
    text = F.lower(F.trim(status))
    number = F.regexp_extract(text, _NUMBERED_STATUS_PATTERN, 2).try_cast("int")
    step = number + F.when(text.startswith("booster"), BOOSTER_STEP_OFFSET).otherwise(
        SINGLE_DOSE
    )
    return F.when(text == terms.SINGLE_DOSE.lower(), SINGLE_DOSE).otherwise(
        fill_null(step, 0)
    )


def _step_to_status(step: Column) -> Column:
    series_labels = F.lit(
        [None, terms.SINGLE_DOSE, terms.FIRST_DOSE, terms.SECOND_DOSE]
    )
    return (
        F.when(
            step > BOOSTER_STEP_OFFSET,
            F.format_string("Booster %d", step - BOOSTER_STEP_OFFSET),
        )
        .when(step > SECOND_DOSE, F.format_string("Dose %d", step - SINGLE_DOSE))
        .otherwise(F.get(series_labels, step))
    )


def _get_distinct_shots(doses: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Normalize and deduplicate reports that specify a shot or a product, counting occurrences."""
    status = F.col("dose_status")
    step = _status_to_step(status).alias("step")
    name = F.lower(F.trim("vaccine_type"))
    product = F.when(~name.isin(*MISSING_PRODUCT_VALUES), F.initcap(name)).alias(
        "product"
    )
    is_standard = status.isin(
        _step_to_status(step), terms.UNVACCINATED, terms.PLACEHOLDER_STATUS
    )
    is_nonstandard = fill_null(~is_standard, True).alias("is_odd")
    is_claim = (step > 0) | is_shot() | is_nonstandard & product.isNotNull()
    shots = doses.filter(F.isnotnull("participant_id") & is_claim)
    return shots.groupBy(
        "participant_id", step, product, is_nonstandard, *extra_cols
    ).count()


def _claim_interpretations() -> Column:
    """Build a claim's candidates (as reported or relabelled) as structs that sort best first."""
    in_submitted = F.col("in_submitted")
    in_accrual = F.col("in_accrual")
    is_after_report = fill_null(
        F.col("day") > F.col("told_on") + REPORT_TOLERANCE_DAYS, False
    )
    score = (
        in_submitted.cast("int") * SUBMITTED_SCORE
        + in_accrual.cast("int") * ACCRUAL_SCORE
        - F.col("has_odd_status").cast("int") * NONSTANDARD_STATUS_PENALTY
        - is_after_report.cast("int") * AFTER_REPORT_PENALTY
    )
    sources = {"both": in_submitted & in_accrual, terms.SUBMITTED: in_submitted}

    def build_candidate(step: Column) -> Column:
        is_relabelled = step != F.col("step")
        return F.struct(
            (is_relabelled.cast("int") * RELABELLED_PENALTY - score).alias("doubt"),
            "day",
            step.alias("step"),
            "product",
            first_matching_label(sources, default=terms.ACCRUAL).alias("day_source"),
            is_relabelled.alias("relabelled"),
            "reports",
            "told_on",
            _claim_struct().alias("claim"),
        )

    reported_step = F.col("step")
    is_unlabelled = F.col("has_odd_status") & F.isnotnull("day")
    steps = [F.when(reported_step > 0, reported_step)]
    steps += [F.when(is_unlabelled, step) for step in STANDARD_DOSE_SEQUENCE]
    # If a feed repeats a first-dose or booster status, the later shot is probably the next step.
    has_next_step = (reported_step == FIRST_DOSE) | (
        reported_step > BOOSTER_STEP_OFFSET
    )
    steps.append(F.when(F.col("repeats_status") & has_next_step, reported_step + 1))
    return F.transform(F.array_compact(F.array(*steps)), build_candidate)


def _append_if_consistent(shots: Column, claim: Column) -> Column:
    is_consistent = F.forall(
        shots, lambda shot: _can_precede(shot, claim) | _can_precede(claim, shot)
    )
    return F.when(is_consistent, F.concat(shots, F.array(claim))).otherwise(shots)


def _can_precede(earlier: Column, later: Column) -> Column:
    """Check step order and minimum spacing. A single-dose series counts as both doses 1 and 2."""
    is_single_dose = earlier["step"] == SINGLE_DOSE
    effective_step = F.when(is_single_dose, SECOND_DOSE).otherwise(earlier["step"])
    has_min_gap = fill_null(
        later["day"] - earlier["day"] >= MIN_DAYS_BETWEEN_SHOTS, True
    )
    return (effective_step < later["step"]) & has_min_gap


def _median_dose_schedule(histories: DataFrame) -> Column:
    """Map each step to its median days since the first dose. Collects at most 2,000 rows."""
    first_shots = F.filter("shots", lambda shot: shot["step"] <= FIRST_DOSE)
    shots = histories.select(
        F.array_min(first_shots["day"]).alias("start"), F.inline("shots")
    )
    medians = dict(
        shots.groupBy("step").agg(F.median(F.col("day") - F.col("start"))).collect()
    )
    steps = F.lit(list(medians))
    days = F.lit(list(medians.values()))
    return F.map_from_arrays(steps.cast("array<int>"), days.cast("array<bigint>"))


def _with_estimated_day(claim: Column, shots: Column, schedule: Column) -> Column:
    """Impute an undated claim's day from the nearest shot, clamped to keep the minimum spacing."""

    def estimate_from(shot: Column) -> Column:
        offset = F.element_at(schedule, claim["step"]) - F.element_at(
            schedule, shot["step"]
        )
        day = shot["day"] + offset
        return F.when(day.isNotNull(), F.struct(F.abs(offset), day.alias("day")))

    prev_day = F.array_max(
        F.filter(shots, lambda shot: shot["step"] < claim["step"])["day"]
    )
    next_day = F.array_min(
        F.filter(shots, lambda shot: shot["step"] > claim["step"])["day"]
    )
    day = F.least(
        F.array_min(F.transform(shots, estimate_from))["day"], claim["told_on"]
    )
    day = F.greatest(
        F.least(day, next_day - MIN_DAYS_BETWEEN_SHOTS),
        prev_day + MIN_DAYS_BETWEEN_SHOTS,
    )
    source = first_matching_label({"estimated": day.isNotNull()}, default="unknown")
    return claim.withField("day", day).withField("day_source", source)


def best_dose_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve duplicate, conflicting, mislabelled and undated reports into dose histories."""
    claims = materialize(aggregate_claims(Study.read(spark, data_dir)))
    shots = materialize(resolve_histories(claims))
    Store(spark, store_dir).publish(
        REJECTED_CLAIMS, find_rejected_claims(claims, shots)
    )
    return shots.drop("claim")
