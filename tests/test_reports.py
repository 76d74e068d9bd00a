"""Boundary-condition tests for reports, with hand-calculated expected results."""

from datetime import date

from cohortline import queries
from tests.support.compare import assert_rows_equal

P, Q = "11_000001", "11_000002"


def test_dose_counts_from_next_day_and_follow_up_ends_at_infection(spark, study_dir):
    data_dir = study_dir(
        submitted_visits=[
            ("a", P, 1, 100),
            ("b", P, 2, 150),
            ("c", Q, 1, 0),
            ("d", Q, 2, 25),
        ],
        submitted_doses=[(P, "Dose 1 of 2", None, 110), (P, "Dose 2 of 2", None, 120)],
        test_reports=[(P, "Positive", None, day) for day in ("100", "120.9", "130")],
    )
    assert_rows_equal(
        queries.incidence_by_dose_count(spark, data_dir),
        [("11", 0, 2, 35, 0, 0), ("11", 1, 1, 10, 1, 3652.5)],
    )
    assert_rows_equal(
        queries.time_to_infection_curve(spark, data_dir),
        [(False, 20, 2, 1, 0, 0.5), (False, 25, 1, 0, 1, 0.5)],
    )


def test_response_sample_is_nearest_to_four_weeks_and_not_after_next_dose(
    spark, study_dir
):
    days = (-31, -30, 27, 29, 60, 68)
    data_dir = study_dir(
        submitted_doses=[(P, "Dose 1 of 2", None, day) for day in (0, 40, 60)],
        biospecimens=[(f"s{day}", None, P, "serum", day) for day in days],
        aliquots=[(f"a{day}", f"s{day}") for day in days],
        vial_receipts=[(f"a{day}",) for day in days],
    )
    assert_rows_equal(
        queries.paired_dose_samples(spark, data_dir),
        [(P, 0, "s-30", 30, "s27", 27), (P, 40, "s29", 11, "s60", 20)],
    )


def test_pick_list_stops_at_exactly_two_millilitres(spark, study_dir):
    vials = {
        "a": ("v", 0.3),
        "b": ("v", 1.4),
        "c": ("v", 0.3),
        "d": ("v", 0.3),
        "e": ("w", 1.9999),
    }
    data_dir = study_dir(
        biospecimens=[("v", "v"), ("w", "w")],
        aliquots=[(vial, visit) for vial, (visit, _) in vials.items()],
        vial_receipts=[
            (vial, "SERUM", volume, "In") for vial, (_, volume) in vials.items()
        ],
    )
    assert_rows_equal(
        queries.serum_pick_list(spark, data_dir),
        [
            ("v", 1, "b", 1.4, 1.4, 4),
            ("v", 2, "a", 0.3, 1.7, 4),
            ("v", 3, "c", 0.3, 2, 4),
        ],
    )


def test_coverage_counts_dose_from_first_weekly_snapshot_on_or_after_it(
    spark, study_dir
):
    data_dir = study_dir(
        accrual_participants=[(P, date(2021, 1, 6))],
        accrual_visits=[(P, 1, 20)],
        accrual_doses=[(P, 1, "Dose 3", None, "7"), (P, 1, "Booster 1", None, "7.5")],
    )
    assert_rows_equal(
        queries.weekly_vaccination_coverage(spark, data_dir),
        [
            ("11", date(2021, 1, 3), 1, 0, 0),
            ("11", date(2021, 1, 10), 1, 1, 0),
            ("11", date(2021, 1, 17), 1, 1, 1),
        ],
    )
