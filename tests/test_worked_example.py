"""Hand-computed results for three synthetic participants: both feeds, accrual only, submitted only."""

from datetime import date

import pytest

from cohortline import queries
from cohortline.plans.samples.collection import DEFAULT_ANCHOR_USERS
from tests.support.compare import assert_rows_equal
from tests.support.tables import write_study

BOTH = "41_000001"
REPORTED = "41_000002"
SUBMITTED = "41_000003"
V1, V2, V3 = (f"{BOTH} : V{number}" for number in (1, 2, 3))
W1, W2 = (f"{SUBMITTED} : V{number}" for number in (1, 2))
CURRENT = "Submitted_Data: Current"
FUTURE = "Accrual Data: Future"
ERROR = "Previously submitted in error"


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_study(
        tmp_path_factory.mktemp("example"),
        participants=[(BOTH, date(2021, 1, 3)), (SUBMITTED, date(2021, 3, 7))],
        accrual_participants=[(BOTH, date(2021, 1, 3)), (REPORTED, None)],
        submitted_visits=[
            (V1, BOTH, 1, 10, "Cancer|IBD"),
            (V2, BOTH, 2, 40, "Cancer|IBD"),
            (V3, BOTH, 3, 100, "Cancer|IBD"),
            (W1, SUBMITTED, 1, 5, "Healthy|X"),
            (W2, SUBMITTED, 2, 12, "Healthy|X"),
        ],
        accrual_visits=[
            (BOTH, 1, 0, "Cancer|IBD", None, "1.5", "N/A"),
            (BOTH, 2, 31, "Cancer|IBD", None, "4", "2"),
            (BOTH, 3, 90, "Cancer|IBD", None, "4", "2"),
            (BOTH, 4, 180, "Cancer|IBD", None, "4", "2"),
            (REPORTED, 1, 20, "IBD", None, "N/A", "N/A"),
        ],
        submitted_doses=[(BOTH, "Dose 1 of 2", "A", 40)],
        accrual_doses=[
            (BOTH, 1, "Unvaccinated", "N/A", "N/A"),
            (BOTH, 2, "Dose 1 of 2", "A", "28"),
            (BOTH, 3, "Dose 2 of 2", "A", "58"),
            (REPORTED, 1, "Dose 1 of 2", "A", "5"),
            (REPORTED, 1, "No vaccination event reported", "N/A", "10"),
        ],
        test_reports=[
            (V1, "Negative by PCR", None, "10"),
            (V1, "Positive by PCR", None, "55"),
        ],
        biospecimens=[
            ("serum", V1, BOTH, "Serum", 10),
            ("cells", V1, BOTH, "PBMC", 10),
        ],
        aliquots=[
            ("s1", "serum", 1.0),
            ("s2", "serum", 0.5),
            ("s3", "serum", 0.5, ERROR),
            ("c1", "cells", 1.0),
            ("c2", "cells", 2.0, ERROR),
        ],
        vial_receipts=[
            ("s1", "SERUM", 1.2, "In"),
            ("s2", "SERUM", 0.0, "Empty"),
            ("c1", "PBMC", 1.0, "In"),
        ],
    )


def test_timeline(spark, example):
    assert_rows_equal(
        queries.visit_vaccination_timeline(spark, example),
        [
            (BOTH, 1, "Cancer", 1, V1, 0, "Unvaccinated", "N/A", None, CURRENT),
            (BOTH, 2, "Cancer", 2, V2, 30, "Unvaccinated", "N/A", None, CURRENT),
            (BOTH, 3, "Cancer", 3, V3, 90, "Dose 2 of 2", "A", 32, CURRENT),
            (BOTH, 4, "Cancer", 4, "N/A", 180, "Dose 2 of 2", "A", 122, FUTURE),
            (REPORTED, 1, "IBD", 1, "N/A", 20, "N/A", None, 0, FUTURE),
            (
                SUBMITTED,
                1,
                "Healthy|X",
                None,
                W1,
                0,
                "No Vaccination Data",
                "N/A",
                None,
                CURRENT,
            ),
            (
                SUBMITTED,
                2,
                "Healthy|X",
                None,
                W2,
                7,
                "No Vaccination Data",
                "N/A",
                None,
                CURRENT,
            ),
        ],
    )


def test_sample_table(spark, example, store):
    assert_rows_equal(
        queries.sample_collection(spark, example, store.location),
        [
            (BOTH, 1, date(2021, 1, 3), 1.7, 1.7, 1.7, 1, 1, 1),
            (BOTH, 2, date(2021, 2, 2), 4, 0, 0, 2, 0, 0),
            (BOTH, 3, date(2021, 4, 3), 4, 0, 0, 2, 0, 0),
            (BOTH, 4, date(2021, 7, 2), 4, -1, -1, 2, -1, -1),
            (REPORTED, 1, date(2000, 1, 21), -1, -1, -1, -1, -1, -1),
            (SUBMITTED, 1, date(2021, 3, 7), 0, 0, 0, 0, 0, 0),
            (SUBMITTED, 2, date(2021, 3, 14), 0, 0, 0, 0, 0, 0),
        ],
    )
    assert_rows_equal(store.table(DEFAULT_ANCHOR_USERS).read(), [(REPORTED,)])


def test_infection_tests(spark, example):
    assert_rows_equal(
        queries.visit_test_timeline(spark, example),
        [
            (BOTH, 1, V1, "No Test Reported", None, "N/A"),
            (BOTH, 2, V2, "Negative Test", 1000, "Unvaccinated"),
            (BOTH, 3, V3, "Postivie Test", 15, "Dose 2 of 2"),
            (SUBMITTED, 1, W1, "No Test Reported", None, "N/A"),
            (SUBMITTED, 2, W2, "No Test Reported", None, "N/A"),
        ],
    )


def test_data_issue_report(spark, example):
    assert_rows_equal(
        queries.data_issue_report(spark, example), [(REPORTED, "missing_anchor")]
    )


def test_shots_hidden_by_look_back(spark, example):
    assert_rows_equal(
        queries.shots_hidden_by_look_back(spark, example),
        [(REPORTED, "accrual", 1, "Dose 1 of 2", "A", 15, 2, 1)],
    )


def test_adjusted_quantities(spark, example):
    assert_rows_equal(
        queries.quantity_adjustments(spark, example),
        [(BOTH, 1, "serum_planned", 1.5, 1.7), (BOTH, 1, "pbmc_submitted", 0, 1)],
    )
