"""Tests for models with no exact expected output, using held-out rows and ground truth."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortline import Study, queries
from cohortline.models.classifier import is_held_out, predict_probability
from cohortline.models.dose_days import predict_dose_days
from cohortline.models.dose_history import REJECTED_CLAIMS
from cohortline.models.dropout import score_visits
from cohortline.models.vial_loss import score_vials
from cohortline.models.void_comments import (
    KNOWN_ERROR_COMMENTS,
    count_comments,
    rank_candidates,
)
from cohortline.operators.skew import HEAVY_ROWS_SETTING
from cohortline.sources.scratch import materialize
from cohortline.vocabulary import ADMINISTERED_DOSE_STATUSES
from tests.support.compare import assert_rows_equal, select


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def collect_values_by_key(df, key_cols, value_col):
    return {row[:-1]: row[-1] for row in df.select(*key_cols, value_col).collect()}


def test_vial_loss_model_beats_baseline_on_held_out_vials(spark, medium_dir):
    vials = queries.vial_loss_model(spark, medium_dir).toPandas()
    held_out = vials[vials.held_out]
    training = vials[~vials.held_out]
    assert area_under_roc(held_out.is_missing, held_out.probability) >= 0.70
    baseline = log_loss(held_out.is_missing, training.is_missing.mean())
    assert log_loss(held_out.is_missing, held_out.probability) < baseline


def test_vial_scores_cover_messy_rows_and_ignore_held_out_receipts(spark, messy_dir):
    study = Study.read(spark, messy_dir)
    scored_df = score_vials(study)
    labels_sql = """
        SELECT aliquot_id, current_label IS NULL, aliquot_id[9] IN ('0', '5')
        FROM aliquots LEFT JOIN vial_receipts ON current_label = aliquot_id
    """
    assert_rows_equal(scored_df.drop("probability"), select(messy_dir, labels_sql))
    probabilities = collect_values_by_key(scored_df, ["aliquot_id"], "probability")
    assert all(0 < probability < 1 for probability in probabilities.values())

    training_receipts_df = study.vial_receipts.where(
        ~is_held_out("current_label", place=9)
    )
    rescored_df = score_vials(study.with_tables(vial_receipts=training_receipts_df))
    assert collect_values_by_key(
        rescored_df, ["aliquot_id"], "probability"
    ) == pytest.approx(probabilities)


def test_vials_are_scored_with_single_class_labels(spark, study_dir):
    data_dir = study_dir(aliquots=[(f"11_00000{number}",) for number in range(10)])
    vials = queries.vial_loss_model(spark, data_dir).collect()
    assert all(0.5 < vial.probability < 1 for vial in vials)


def test_dropout_is_predicted_on_held_out_visits(spark, medium_dir):
    visits = (
        queries.dropout_risk_model(spark, medium_dir)
        .where("held_out")
        .dropna()
        .toPandas()
    )
    assert area_under_roc(visits.was_last, visits.probability) >= 0.6
    assert visits.probability.mean() == pytest.approx(visits.was_last.mean(), abs=0.06)


def test_dropout_scores_cover_messy_rows_and_ignore_later_visits(spark, messy_dir):
    study = Study.read(spark, messy_dir)
    key_cols = ["participant_id", "visit_number"]
    scored_df = score_visits(study)
    labels_sql = """
        SELECT participant_id, visit_number,
            if(min(loaded_at) <= max(max(loaded_at)) OVER () - INTERVAL 270 DAY,
                visit_number = max(visit_number) OVER (PARTITION BY participant_id), NULL),
            participant_id[-1] IN ('0', '5')
        FROM accrual_visits GROUP BY participant_id, visit_number
    """
    assert_rows_equal(scored_df.drop("probability"), select(messy_dir, labels_sql))
    probabilities = collect_values_by_key(scored_df, key_cols, "probability")
    assert all(0 < probability < 1 for probability in probabilities.values())

    truncated_df = study.accrual_visits.where(
        ~is_held_out("participant_id") | (F.col("visit_number") < 3)
    )
    rescored = collect_values_by_key(
        score_visits(study.with_tables(accrual_visits=truncated_df)),
        key_cols,
        "probability",
    )
    assert rescored == pytest.approx(
        {visit: probabilities[visit] for visit in rescored}
    )


def test_dose_day_predictions_beat_per_status_median_baseline(spark, medium_dir):
    doses = queries.impute_dose_days(spark, medium_dir).dropna().toPandas()
    held_out = doses[doses.held_out]
    training = doses[~doses.held_out]
    medians = held_out.dose_status.map(
        training.groupby("dose_status").known_day.median()
    )
    mae = (held_out.predicted_day - held_out.known_day).abs().mean()
    assert mae <= 0.5 * (medians - held_out.known_day).abs().mean()


def test_dose_day_predictions_cover_messy_rows_without_target_leakage(spark, messy_dir):
    study = Study.read(spark, messy_dir)
    key_cols = ["participant_id", "dose_status"]
    predicted_df = predict_dose_days(study)
    known_days_sql = """
        SELECT participant_id, dose_status, min(study_day), participant_id[-1] IN ('0', '5')
        FROM parsed_accrual_doses WHERE is_shot AND participant_id IS NOT NULL GROUP BY ALL
    """
    assert_rows_equal(
        predicted_df.drop("predicted_day"),
        select(messy_dir, known_days_sql, "parsed_accrual_doses"),
    )
    assert np.isfinite(predicted_df.toPandas().predicted_day).all()

    is_altered = is_held_out("participant_id") & (F.col("dose_status") == "Dose 2 of 2")
    day_text = F.when(is_altered, "777").otherwise(F.col("study_day_text"))
    altered_df = study.accrual_doses.withColumn("study_day_text", day_text)
    rerun_df = predict_dose_days(study.with_tables(accrual_doses=altered_df)).where(
        is_altered
    )
    expected = collect_values_by_key(
        predicted_df.where(is_altered), key_cols, "predicted_day"
    )
    assert expected and collect_values_by_key(
        rerun_df, key_cols, "predicted_day"
    ) == pytest.approx(expected)


@pytest.mark.parametrize("predict", [score_visits, predict_dose_days])
def test_predictions_do_not_depend_on_skew_threshold(
    spark, messy_dir, configure, predict
):
    def collect_predictions():
        return {
            row[:-1]: row[-1] for row in predict(Study.read(spark, messy_dir)).collect()
        }

    expected = collect_predictions()
    configure(HEAVY_ROWS_SETTING, 6)
    assert collect_predictions() == pytest.approx(expected)


def test_visit_pattern_clusters_are_compact_and_converged(spark, medium_dir):
    participants = queries.visit_pattern_clusters(spark, medium_dir).toPandas()
    points = np.log1p(
        participants[["visit_days", "span_days", "longest_gap"]].to_numpy(float)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(participants.cluster_id) == set(range(5))
    centroids = np.array(
        [points[participants.cluster_id == i].mean(axis=0) for i in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == participants.cluster_id).mean() >= 0.98
    assert ((points - centroids[participants.cluster_id]) ** 2).sum() <= 0.1 * (
        points**2
    ).sum()


def test_visit_patterns_handle_duplicates_nulls_and_negative_days(spark, study_dir):
    days = [
        ("a", 5),
        ("a", 5),
        ("a", -5),
        ("a", 8),
        ("a", None),
        ("b", 3),
        ("c", None),
        (None, 1),
    ]
    visits = [
        (str(number), participant, 1, day)
        for number, (participant, day) in enumerate(days)
    ]
    result_df = queries.visit_pattern_clusters(
        spark, study_dir(submitted_visits=visits)
    )
    assert_rows_equal(result_df.drop("cluster_id"), [("a", 3, 13, 10), ("b", 1, 0, 0)])


def test_void_comments_are_suggested_by_wording_or_missing_receipts(spark, study_dir):
    # Synthetic comments, each mapped to the number of vials received out of 20.
    receipt_counts = {
        None: 18,
        "": 18,
        "Previously submitted in error": 1,
        "Sorry, this was submitted in error": 18,
        "Couldn't be located": 18,
        "Freezer 7 thawed": 0,
        "Cap is cracked": 17,
        "Slightly cloudy": 19,
        "Label was reprinted because the printer did not work in the morning": 18,
        **{
            f"Moved to shelf {number}; the box was not full": 18 for number in range(40)
        },
    }
    data_dir = study_dir(
        aliquots=[
            (f"{text}/{n}", None, None, text)
            for text in receipt_counts
            for n in range(20)
        ],
        vial_receipts=[
            (f"{text}/{n}",)
            for text in receipt_counts
            for n in range(receipt_counts[text])
        ],
        submitted_doses=[
            ("p", None, None, None, text) for text in ("Input error", "Card seen", "4")
        ],
    )
    result_df = queries.suggest_void_comments(spark, data_dir)
    assert_rows_equal(
        result_df.where("suggested").select("table_name", "comment", "basis"),
        [
            ("aliquots", "Sorry, this was submitted in error", "wording"),
            ("aliquots", "Couldn't be located", "wording"),
            ("aliquots", "Freezer 7 thawed", "receipts"),
            ("submitted_doses", "Input error", "wording"),
        ],
    )


def test_leave_one_out_recovers_most_known_error_comments(spark, medium_dir):
    comments_df = materialize(count_comments(Study.read(spark, medium_dir)))
    results = []
    for text in KNOWN_ERROR_COMMENTS:
        is_left_out = F.lower("comment").eqNullSafe(text.lower())
        masked_df = comments_df.withColumn(
            "is_listed", F.col("is_listed") & ~is_left_out
        )
        ranked_df = rank_candidates(
            masked_df, [other for other in KNOWN_ERROR_COMMENTS if other != text]
        )
        results += ranked_df.where(F.col("comment") == text).collect()
    assert np.mean([row.suggested for row in results]) > 0.6


def test_classifier_learns_every_value_of_high_cardinality_feature(spark):
    value = F.col("id") % 1_500
    df = spark.range(60_000).select(
        value.alias("value"),
        (value % 2 == 0).alias("outcome"),
        F.lit(False).alias("held_out"),
    )
    scored_df = predict_probability(df, ["value"], "outcome")
    error = F.abs(F.col("outcome").cast("int") - F.col("probability"))
    assert scored_df.agg(F.max(error)).first()[0] < 0.45


def test_dose_history_accepts_any_dose_number_and_records_rejection_reasons(
    spark, study_dir, store
):
    reports = [
        ("Dose 4", 50),
        ("Booster 3", 200),
        ("Booster 4", 400),
        ("booster 12 ", 900),
    ]
    reports += [("Dose 4", 55), ("Booster 5", 401), ("Booster shot", None)]
    data_dir = study_dir(
        accrual_doses=[("p", 1, status, None, str(day)) for status, day in reports]
    )
    history_df = queries.best_dose_history(spark, data_dir, store.location)
    accepted = [
        (1, "Dose 4", 50),
        (2, "Booster 3", 200),
        (3, "Booster 4", 400),
        (4, "Booster 12", 900),
    ]
    assert_rows_equal(
        history_df.select("shot_number", "dose_status", "study_day"), accepted
    )
    rejected = [
        ("p", "Dose 4", 55, 1, "better_report_kept"),
        ("p", "Booster 5", 401, 1, "contradicts_history"),
        ("p", None, None, 1, "names_no_shot"),
    ]
    assert_rows_equal(store.table(REJECTED_CLAIMS).read(), rejected)


def test_dose_history_resolves_each_type_of_reporting_error(spark, study_dir):
    participants = ("agreed", "typo", "relabel", "undated", "lonely")
    data_dir = study_dir(
        submitted_visits=[
            (participant, participant, 1, 100) for participant in participants
        ],
        accrual_visits=[("typo", 1, 60)],
        submitted_doses=[
            ("agreed", "Dose 1 of 2", "ALPHA", 110),
            ("agreed", "dose 2 of 2 ", "Unknown", 131),
            (
                "agreed",
                "Booster 1",
                "Alpha",
                300,
                "Record previously submitted in error.",
            ),
            ("typo", "Dose 1 of 1", "Beta", 515),
            ("undated", "Dose 1 of 2", None, 105),
            ("undated", "Dose 2 of 2", None, None),
            ("lonely", "Booster 2", None, None),
            (None, "Dose 3", None, 1),
        ],
        accrual_doses=[
            ("agreed", 1, "Dose 1 of 2", "Alpha", "10.5"),
            ("agreed", 1, "Dose 2 of 2", "Alpha", "31"),
            ("agreed", 1, "Dose 2 of 2", "Alpha", "31"),
            ("agreed", 1, "Booster 1", "Alpha", "12"),
            ("agreed", 1, "Unvaccinated", "N/A", "0"),
            ("typo", 1, "Dose 1 of 1", None, "50"),
            ("relabel", 1, "Dose 1 of 2", "Alpha", "-42"),
            ("relabel", 1, "Dose 1 of 2", "Alpha", "-21"),
            ("relabel", 1, "Unknown", "Beta", "200"),
            ("relabel", 1, None, "N/A", "400"),
        ],
    )
    assert_rows_equal(
        queries.best_dose_history(spark, data_dir),
        [
            ("agreed", 1, "Dose 1 of 2", 10, "Alpha", "both", False, 2),
            ("agreed", 2, "Dose 2 of 2", 31, "Alpha", "both", False, 3),
            ("typo", 1, "Dose 1 of 1", 50, "Beta", "accrual", False, 1),
            ("relabel", 1, "Dose 1 of 2", -42, "Alpha", "accrual", False, 1),
            ("relabel", 2, "Dose 2 of 2", -21, "Alpha", "accrual", True, 1),
            ("relabel", 3, "Booster 1", 200, "Beta", "accrual", True, 1),
            ("undated", 1, "Dose 1 of 2", 5, None, "submitted", False, 1),
            ("undated", 2, "Dose 2 of 2", 26, None, "estimated", False, 1),
            ("lonely", 1, "Booster 2", None, None, "unknown", False, 1),
        ],
    )


def test_dose_history_recovers_most_of_ground_truth(spark, study_dir):
    rng, ground_truth = Random(0), set()
    for participant in map(str, range(300)):
        first_dose_day = rng.randrange(-200, 100)
        ground_truth.add((participant, "Dose 1 of 2", first_dose_day))
        ground_truth.add(
            (participant, "Dose 2 of 2", first_dose_day + rng.randrange(21, 29))
        )
        ground_truth.add(
            (participant, "Booster 1", first_dose_day + rng.randrange(200, 260))
        )

    def generate_reports():
        # A quarter of the reports are deliberately dropped, undated, a year off or mislabelled.
        for participant, status, day in sorted(ground_truth):
            corrupted = [
                None,
                (status, None),
                (status, day + 365),
                ("Dose 1 of 2", day),
            ]
            if report := rng.choice(corrupted + [(status, day)] * 12):
                yield participant, *report

    data_dir = study_dir(
        submitted_visits=[(str(number), str(number), 1, 0) for number in range(300)],
        submitted_doses=[
            (participant, status, None, day)
            for participant, status, day in generate_reports()
        ],
        accrual_doses=[
            (participant, 1, status, None, str(day))
            for participant, status, day in generate_reports()
        ],
    )
    history_df = queries.best_dose_history(spark, data_dir)
    actual = set(
        map(
            tuple,
            history_df.select("participant_id", "dose_status", "study_day").collect(),
        )
    )
    assert len(actual & ground_truth) >= 0.88 * max(len(ground_truth), len(actual))


def test_dose_history_from_messy_reports_has_valid_order_and_intervals(
    spark, messy_dir
):
    histories = defaultdict(list)
    for dose in (
        queries.best_dose_history(spark, messy_dir).sort("shot_number").collect()
    ):
        histories[dose.participant_id].append(dose)
    assert histories
    for doses in histories.values():
        assert [dose.shot_number for dose in doses] == list(range(1, len(doses) + 1))
        ranks = [ADMINISTERED_DOSE_STATUSES.index(dose.dose_status) for dose in doses]
        assert ranks == sorted(set(ranks)) and not (0 in ranks and {1, 2} & set(ranks))
        days = [dose.study_day for dose in doses if dose.study_day is not None]
        assert all(later - earlier >= 14 for earlier, later in pairwise(days))
