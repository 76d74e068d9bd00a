"""Edge-case tests on small synthetic studies with manually calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from cohortline import queries
from tests.support.compare import assert_rows_equal
from tests.support.tables import EARLY

ANN = "11_000001"
BOB = "11_000002"
CAT = "22_000003"
SUNDAY = date(2021, 1, 3)
SPECIMEN_ERROR_COMMENT = "Previously submitted in error"
DOSE_ERROR_COMMENT = "Record previously submitted in error."


def days_later(days):
    return EARLY + timedelta(days=days)


@pytest.fixture
def run(spark, study_dir):
    return lambda query_name, **tables: getattr(queries, query_name)(
        spark, study_dir(**tables)
    )


def test_refresh_offsets(run):
    result = run(
        "refresh_offsets",
        visit_offsets=[
            ("stale", 5),
            ("right", -2),
            ("alone", 9),
            ("undated", 4),
            ("blank", None),
        ],
        submitted_visits=[
            ("1", "stale", 1, 8),
            ("2", "stale", 2, 3),
            ("3", "right", 1, -2),
            ("4", "right", 2, None),
            ("5", "undated"),
            ("6", "blank"),
            ("7", "new", 1, 0),
            ("8", None, 1, 1),
        ],
    )
    expected = [
        ("stale", 3, "updated"),
        ("right", -2, "unchanged"),
        ("alone", 9, "kept"),
        ("undated", None, "updated"),
        ("blank", None, "unchanged"),
        ("new", 0, "inserted"),
    ]
    assert_rows_equal(result, expected)


def test_sync_anchor_dates(run):
    monday = date(2021, 1, 4)
    result = run(
        "sync_anchor_dates",
        participants=[
            ("a", SUNDAY),
            ("b", None),
            ("c", SUNDAY),
            ("d", None),
            ("e", SUNDAY),
        ],
        accrual_participants=[
            ("a", monday),
            ("b", SUNDAY),
            ("c",),
            ("e", SUNDAY),
            ("f", SUNDAY),
        ],
    )
    expected = [
        ("a", monday, SUNDAY, True),
        ("b", SUNDAY, None, True),
        ("c", SUNDAY, SUNDAY, False),
        ("d", None, None, False),
        ("e", SUNDAY, SUNDAY, False),
    ]
    assert_rows_equal(result, expected)


def test_sync_cohorts(run):
    result = run(
        "sync_cohorts",
        accrual_visits=[
            (ANN, 1, 0, "Z", "old"),
            (ANN, 2, 9, "A|B", None),
            (ANN, 2, 9, "A|B", "site"),
            (ANN, 2, 9, "A", "zzz"),
            (ANN, 3, 20, "No Data", "late"),
            (BOB, 1, 0, "", None),
        ],
        submitted_visits=[
            ("1", ANN, 1, 0, "a|b", "x"),
            ("2", ANN, 2, 9, "A|B", "x"),
            ("3", BOB, 1, 0, None, "x"),
            ("4", None, 1, 0, "C", "x"),
        ],
    )
    expected = [
        ("1", ANN, "A|B", "site", True),
        ("2", ANN, "A|B", "x", False),
        ("3", BOB, "", "No Data", True),
        ("4", None, "C", "x", False),
    ]
    assert_rows_equal(result, expected)


def test_participant_event_order(run):
    result = run(
        "participant_event_order",
        accrual_participants=[(ANN,)],
        accrual_visits=[(ANN, 1, 0), (ANN, 2, None)],
        accrual_doses=[
            (ANN, 1, "Dose 1 of 2", "Alpha", "0"),
            (ANN, 1, "Dose 1 of 2", "Alpha", "0"),
            (ANN, 1, "Unvaccinated", "N/A", "0"),
            (ANN, 1, None, "Beta", "0"),
            (ANN, 1, "Booster 1", None, "-0.5"),
            (BOB, 1, "Dose 3", None, "4"),
        ],
    )
    expected = [
        (1, "visit", -1000.0, 2, "N/A", None),
        (2, "dose", -0.5, None, "Booster 1", None),
        (3, "dose", 0.0, None, "Unvaccinated", "N/A"),
        (4, "visit", 0.0, 1, "N/A", None),
        (5, "dose", 0.0, None, "N/A", "Beta"),
        (6, "dose", 0.0, None, "Dose 1 of 2", "Alpha"),
        (7, "dose", 0.0, None, "Dose 1 of 2", "Alpha"),
    ]
    assert_rows_equal(result, [(ANN, "accrual", *row) for row in expected])


def test_participant_universe(run):
    result = run(
        "participant_universe",
        participants=[("both",), ("half",), ("idle",)],
        accrual_participants=[("both",), ("told",)],
        submitted_visits=[
            ("1", "both"),
            ("2", "half"),
            ("3", "told"),
            ("4", None),
            ("5", "BOTH"),
        ],
        accrual_visits=[("both", 1), ("both", 1), ("half", 1), ("told", 1)],
    )
    expected = [
        ("both", 1, 2, "both"),
        ("half", 1, 1, "submitted"),
        ("told", 1, 1, "accrual"),
        ("idle", 0, 0, "none"),
        ("BOTH", 1, 0, "none"),
    ]
    assert_rows_equal(result, expected)


# The site has not submitted the second visit, which shifts all later pairs.
SKIPPED_VISIT = {
    "participants": [(ANN,)],
    "accrual_participants": [(ANN,)],
    "submitted_visits": [("a", ANN, 1, 100), ("c", ANN, 3, 160), ("d", ANN, 4, 173)],
    "accrual_visits": [(ANN, 1, 6), (ANN, 2, 30), (ANN, 3, 66), (ANN, 4, 90)],
}


def test_align_visits(run):
    expected = [
        (ANN, 1, "a", 1, 0, None, 1, 6, None),
        (ANN, 2, "c", 3, 60, None, 2, 30, None),
        (ANN, 3, "d", 4, 73, None, 3, 66, None),
        (ANN, 4, None, None, None, None, 4, 90, None),
    ]
    assert_rows_equal(run("align_visits", **SKIPPED_VISIT), expected)


def test_feed_visit_drift(run):
    expected = [(ANN, 2, "c", 60, -30, 3), (ANN, 3, "d", 73, -7, None)]
    assert_rows_equal(run("feed_visit_drift", **SKIPPED_VISIT), expected)


SPECIMENS = {
    "biospecimens": [
        ("serum", "v", ANN, "Serum", 1),
        ("shouted", "v", BOB, "SERUM", 2, SPECIMEN_ERROR_COMMENT.upper()),
        ("untyped", "v", ANN, None, 3),
        ("void", "v", ANN, "PBMC", 4, SPECIMEN_ERROR_COMMENT),
        ("only untyped", "w", ANN, None, 5),
        ("no visit", None, ANN, "PBMC", 6),
    ],
    "aliquots": [
        ("1", "serum", 0.5),
        ("2", "serum", None, f"{SPECIMEN_ERROR_COMMENT} "),
        ("3", "shouted", 1.0, SPECIMEN_ERROR_COMMENT.upper()),
        ("4", "void"),
        ("5", None),
    ],
}


def test_pivot_specimen_counts(run):
    assert_rows_equal(run("pivot_specimen_counts", **SPECIMENS), [("v", 2, None, 1)])


def test_specimen_crosstab(run):
    details = [(ANN, 1), (ANN, 1), (BOB, 2), (ANN, 3)]
    assert_rows_equal(
        run("specimen_crosstab", **SPECIMENS),
        [("v", *row, 2, None, 1) for row in details],
    )


def test_specimen_vial_provenance(run):
    expected = [
        ("serum", "1", "v", "Serum", Decimal("0.5"), "both"),
        ("serum", "2", "v", "Serum", None, "both"),
        ("shouted", None, "v", "SERUM", None, "left_only"),
        ("untyped", None, "v", None, None, "left_only"),
        ("only untyped", None, "w", None, None, "left_only"),
        ("no visit", None, None, "PBMC", None, "left_only"),
        ("void", "4", None, None, None, "right_only"),
        (None, "5", None, None, None, "right_only"),
    ]
    assert_rows_equal(run("specimen_vial_provenance", **SPECIMENS), expected)


def test_vial_discrepancies(run):
    result = run(
        "vial_discrepancies",
        biospecimens=[
            ("s", None, None, "Serum"),
            ("gone", None, None, None, None, SPECIMEN_ERROR_COMMENT),
        ],
        aliquots=[(label, "s", 1.0) for label in "abcd"]
        + [("e", "gone"), ("f", "unknown")],
        vial_receipts=[
            ("a", "SERUM", 1.1),
            ("b", "SERUM ", 1.1001),
            ("c", None, 0.0, "EMPTY"),
            ("d", None, None, None, EARLY - timedelta(microseconds=1)),
            ("e", "PBMC"),
            ("f", "PBMC"),
            ("g",),
        ],
    )
    expected = [
        ("b", "material_mismatch", "s"),
        ("b", "volume_mismatch", "s"),
        ("d", "received_before_listed", "s"),
        ("e", "void_but_received", "gone"),
        ("g", "unknown_label", None),
    ]
    assert_rows_equal(result, expected)


def test_shipment_backlog(run):
    result = run(
        "shipment_backlog",
        biospecimens=[
            ("s", None, None, "SERUM"),
            ("t",),
            ("gone", None, None, None, None, SPECIMEN_ERROR_COMMENT),
        ],
        aliquots=[
            ("11_arrived", "s", 9.0, None, days_later(366)),
            ("11_a", "s", 1.5, None, days_later(336)),
            ("11_b", "s", -0.25, None, days_later(340)),
            ("11_c", "s", None, None, days_later(335)),
            ("22_d", "t", 2.0, None, days_later(1)),
            ("22_e", "t", 3.0),
            ("22_f", "t", 1.0, SPECIMEN_ERROR_COMMENT),
            ("22_g", "gone"),
            ("22_h", "unknown"),
        ],
        vial_receipts=[("11_arrived",)],
    )
    expected = [
        ("11", "serum", "0-30", 2, 1, 1.25, 30),
        ("11", "serum", "31-90", 1, 1, 0.0, 31),
        ("22", "other", "91-365", 1, 1, 2.0, 365),
        ("22", "other", "366+", 1, 1, 3.0, 366),
    ]
    assert_rows_equal(result, expected)


def test_receipt_delay_quantiles(run):
    delays = {
        f"11_{n}": days
        for n, days in enumerate([-1] * 40 + [3] * 40 + [8] * 15 + [70] * 5)
    }
    delays["22_0"] = 0.9
    result = run(
        "approx_receipt_delay_quantiles",
        aliquots=[(label,) for label in [*delays, "33_never"]],
        vial_receipts=[
            (label, None, None, None, days_later(n)) for label, n in delays.items()
        ],
    )
    by_site = [("11", 100, -1, 3, 8, 70, 70), ("22", 1, 0, 0, 0, 0, 0)]
    assert_rows_equal(result, [*by_site, ("(all)", 101, -1, 3, 8, 70, 70)])


# One participant has serum draws 13 and 14 days after a dose. Another is only in the accrual feed.
TWO_DRAWS = {
    "participants": [(ANN, date(2021, 1, 31))],
    "accrual_participants": [(ANN,), (CAT,)],
    "submitted_visits": [("a", ANN, 1, 13), ("b", ANN, 2, 14)],
    "accrual_visits": [(ANN, 1, 0, "A", None, "4", "2"), (ANN, 2, 1, "A"), (CAT, 1, 0)],
    "submitted_doses": [(ANN, "Dose 3", None, 0)],
    "biospecimens": [("s", "a", ANN, "Serum"), ("t", "b", ANN, "Serum")],
    "aliquots": [("1", "s", 2.0), ("2", "t", 1.0)],
    "vial_receipts": [("1", "SERUM", 1.0, "In"), ("2", "SERUM", 0.5, "In")],
}


def test_sample_fulfilment_rollup(run):
    expected = [
        ("11", "2021-01", 1, 4.0, 2.0, 1.0, 2.0, 0.0, 0.0, 0.25),
        ("11", "2021-02", 1, 1.0, 1.0, 0.5, 0.0, 0.0, 0.0, 0.5),
        ("11", "(all)", 2, 5.0, 3.0, 1.5, 2.0, 0.0, 0.0, 0.3),
        ("22", "2000-01", 1, *[0.0] * 6, None),
        ("22", "(all)", 1, *[0.0] * 6, None),
        ("(all)", "(all)", 3, 5.0, 3.0, 1.5, 2.0, 0.0, 0.0, 0.3),
    ]
    assert_rows_equal(run("sample_fulfilment_rollup", **TWO_DRAWS), expected)


def test_sample_availability_cube(run):
    expected = [
        (cohort, status, *window)
        for cohort in ("A", "(all)")
        for status in ("Dose 3", "(all)")
        for window in [("0-13", 1, 1, 1.0), ("14-60", 1, 1, 0.5), ("(all)", 2, 1, 1.5)]
    ]
    assert_rows_equal(run("sample_availability_cube", **TWO_DRAWS), expected)


def test_top_serum_series(run):
    draws = [
        ("11_often", 0.14),
        ("11_often", 0.14),
        ("11_much", 9.0),
        ("22_trace", 0.04),
    ]
    draws += [(None, 5.0)] + [(f"11_{n}", 1.0) for n in range(9)]
    result = run(
        "top_serum_series",
        submitted_visits=[(str(n), pid) for n, (pid, _) in enumerate(draws)],
        biospecimens=[(str(n), str(n)) for n in range(len(draws))],
        aliquots=[(str(n), str(n)) for n in range(len(draws))],
        vial_receipts=[
            (str(n), "SERUM", volume, "In") for n, (_, volume) in enumerate(draws)
        ],
    )
    tied_rows = [("11", n + 3, f"11_{n}", 1, 1.0) for n in range(8)]
    assert_rows_equal(
        result,
        [("11", 1, "11_often", 2, 0.2), ("11", 2, "11_much", 1, 9.0), *tied_rows],
    )


def test_near_miss_void_comments(run):
    comments = [
        SPECIMEN_ERROR_COMMENT.upper(),
        f"{SPECIMEN_ERROR_COMMENT} ",
        f"{SPECIMEN_ERROR_COMMENT} ",
        SPECIMEN_ERROR_COMMENT[:-10],
        SPECIMEN_ERROR_COMMENT[:-11],
        f"{SPECIMEN_ERROR_COMMENT}🙂",
        None,
    ]
    result = run(
        "near_miss_void_comments",
        aliquots=[(str(n), None, None, comment) for n, comment in enumerate(comments)],
    )
    expected = [
        (f"{SPECIMEN_ERROR_COMMENT} ", SPECIMEN_ERROR_COMMENT, 1, 2),
        (SPECIMEN_ERROR_COMMENT[:-10], SPECIMEN_ERROR_COMMENT, 10, 1),
        (f"{SPECIMEN_ERROR_COMMENT}🙂", SPECIMEN_ERROR_COMMENT, 1, 1),
    ]
    assert_rows_equal(result, expected)


def test_frequent_vial_comments(run):
    comments = (
        ["OK", " ok "] * 148
        + ["ok\t"] * 3
        + ["rare"]
        + [SPECIMEN_ERROR_COMMENT, " ", None] * 200
    )
    result = run(
        "frequent_vial_comments",
        aliquots=[(str(n), None, None, comment) for n, comment in enumerate(comments)],
    )
    assert_rows_equal(result, [("ok", 296), ("ok\t", 3)])


def test_dose_feed_conflicts(run):
    result = run(
        "dose_feed_conflicts",
        submitted_visits=[("v", ANN, 1, 100)],
        submitted_doses=[
            (ANN, "Dose 1 of 2", "Alpha", 110),
            (ANN, "Dose 1 of 2", None, 115),
            (ANN, "Dose 2 of 2", "Alpha", 130),
            (ANN, "Dose 3", "Alpha", None),
            (ANN, "Booster 1", None, 300),
            (ANN, "Booster 2", None, 400),
            (ANN, "Booster 3", None, 500, DOSE_ERROR_COMMENT),
        ],
        accrual_doses=[
            (ANN, 1, "Dose 1 of 2", "Alpha", "10.0"),
            (ANN, 1, "Dose 2 of 2", None, "30.5"),
            (ANN, 1, "Dose 3", "alpha", "90"),
            (ANN, 1, "Booster 1", None, "about 200"),
            (ANN, 1, "Booster 3", None, "400"),
            (ANN, 1, "Unvaccinated", None, "0"),
        ],
    )
    expected = [
        (ANN, "Dose 1 of 2", 10, 10.0, "agree"),
        (ANN, "Dose 2 of 2", 30, 30.5, "day_conflict"),
        (ANN, "Dose 3", None, 90.0, "type_conflict"),
        (ANN, "Booster 1", 200, None, "undated"),
        (ANN, "Booster 2", 300, None, "submitted_only"),
        (ANN, "Booster 3", None, 400.0, "accrual_only"),
    ]
    assert_rows_equal(result, expected)


def test_broken_reference_audit(run):
    result = run(
        "broken_reference_audit",
        participants=[("p",)],
        submitted_visits=[("v", "p"), ("w", "P"), ("x", "P"), ("y", None)],
        accrual_visits=[("p", 1)],
        test_reports=[("v",), ("v ",)],
        biospecimens=[("s", "v", "q", None, None, SPECIMEN_ERROR_COMMENT)],
        aliquots=[("a", "s")],
        vial_receipts=[("a",), ("b",), ("c",)],
    )
    expected = [
        ("submitted_visits", "participants", 4, 1, 2, 1),
        ("visit_offsets", "participants", 0, 0, 0, 0),
        ("submitted_doses", "participants", 0, 0, 0, 0),
        ("biospecimens", "participants", 1, 0, 1, 1),
        ("accrual_participants", "participants", 0, 0, 0, 0),
        ("accrual_visits", "accrual_participants", 1, 0, 1, 1),
        ("accrual_doses", "accrual_participants", 0, 0, 0, 0),
        ("test_reports", "submitted_visits", 2, 0, 1, 1),
        ("biospecimens", "submitted_visits", 1, 0, 0, 0),
        ("aliquots", "biospecimens", 1, 0, 0, 0),
        ("vial_receipts", "aliquots", 3, 0, 2, 2),
    ]
    assert_rows_equal(result, expected)


def test_site_data_quality(run):
    result = run(
        "site_data_quality",
        participants=[(ANN, date(2019, 1, 1))],
        accrual_participants=[(ANN, EARLY.date())],
        submitted_visits=[
            ("11_a", ANN, 1, 50, None, None, days_later(90)),
            ("11_b", ANN, None, 60, None, None, days_later(101)),
            ("11_c", ANN, 3, None),
            ("22_d", None, 1, 5),
            ("22_e", CAT, 1, 5),
        ],
        biospecimens=[
            ("s", "11_a"),
            ("t", "11_a"),
            ("u", "11_b", None, None, None, SPECIMEN_ERROR_COMMENT),
        ],
    )
    assert_rows_equal(
        result, [("11", 3, 1, 1, 0, 2, 1, 90.5), ("22", 2, 0, 0, 2, 2, 0, None)]
    )


def test_doses_around_specimen(run):
    specimen_days = {"before": 3, "same day": 40, "after": 900, "undated": None}
    result = run(
        "doses_around_specimen",
        biospecimens=[
            (name, None, ANN, None, day) for name, day in specimen_days.items()
        ]
        + [
            ("void", None, ANN, None, 20, SPECIMEN_ERROR_COMMENT),
            ("nobody's", None, None, None, 20),
        ],
        submitted_doses=[
            (ANN, "Dose 1 of 2", None, 10),
            (ANN, "Dose 1 of 2", "Zeta", 10),
            (ANN, "Dose 3", "Alpha", 10),
            (ANN, "Dose 3", "Alpha", 30, DOSE_ERROR_COMMENT),
            (ANN, "Dose 2 of 2", None, 40),
            (None, "Dose 3", None, 1),
        ],
    )
    expected = [
        ("before", None, None, None, 7),
        ("same day", "Dose 1 of 2", "Zeta", 30, 0),
        ("after", "Dose 2 of 2", None, 860, None),
        ("undated", None, None, None, None),
        ("nobody's", None, None, None, None),
    ]
    assert_rows_equal(result, expected)


def test_visit_exposure_history(run):
    days = {ANN: [10, 11, 23, 24, 200, None], BOB: [6], CAT: [6, 8], None: [1]}
    doses = [(ANN, 10), (ANN, 10), (ANN, None), (BOB, 5), (CAT, 7)]
    positive_tests = [(ANN, "23.9"), (ANN, "30"), (ANN, "114"), (BOB, "5"), (CAT, "5")]
    result = run(
        "visit_exposure_history",
        submitted_visits=[
            (f"{pid} {day}", pid, 1, day) for pid in days for day in days[pid]
        ],
        submitted_doses=[
            *[(pid, "Dose 1 of 1", None, day) for pid, day in doses],
            (ANN, "Dose 3", None, 0, DOSE_ERROR_COMMENT),
        ],
        test_reports=[(pid, "Positive", None, day) for pid, day in positive_tests],
    )
    expected = [
        (f"{ANN} 10", "none", 0, 0, None, None, None),
        (f"{ANN} 11", "vaccinated", 1, 0, 1, None, None),
        (f"{ANN} 23", "vaccinated", 1, 0, 13, None, None),
        (f"{ANN} 24", "vaccinated_then_infected", 1, 1, 14, 1, None),
        (f"{ANN} 200", "vaccinated_then_infected", 1, 2, 190, 86, 86),
        (f"{BOB} 6", "infected_then_vaccinated", 1, 1, 1, 1, None),
        (f"{CAT} 6", "infected", 0, 1, None, 1, None),
        (f"{CAT} 8", "infected_then_vaccinated", 1, 1, 1, 3, None),
        *[(visit_id, "unknown", *[None] * 5) for visit_id in (f"{ANN} None", "None 1")],
    ]
    assert_rows_equal(result.drop("participant_id"), expected)


def test_follow_up_gaps(run):
    days = {ANN: [5, 5, 15, 25, 36, 58], BOB: [0, 10, 20, 40, None], CAT: [0, 1, 500]}
    visits = [(pid, day) for pid in days for day in days[pid]]
    result = run(
        "follow_up_gaps",
        submitted_visits=[(str(n), pid, 1, day) for n, (pid, day) in enumerate(visits)],
    )
    assert_rows_equal(result, [(ANN, 31, 53, 22, 10.5)])


THREE_COURSES = {
    "participants": [(ANN,)],
    "accrual_participants": [(ANN,), (BOB,), (CAT,)],
    "submitted_visits": [("v", ANN, 1, 7)],
    "accrual_visits": [
        (ANN, 1, 0, "A"),
        (ANN, 2, 10, "B"),
        (ANN, 3, 31, "B"),
        (BOB, 1, 0, "A"),
        (BOB, 2, 40, "A"),
        (CAT, 1, 0),
    ],
    "accrual_doses": [(BOB, 2, "Dose 3", None, "5")],
}


def test_visit_retention(run):
    expected = [
        ("A", 1, 2, 1, 1.0, None),
        ("A", 2, 2, 0, 1.0, 1.0),
        ("A", 3, 1, 0, 0.5, 0.5),
        ("(none)", 1, 1, 0, 1.0, None),
    ]
    assert_rows_equal(run("visit_retention", **THREE_COURSES), expected)


def test_dose_state_transitions(run):
    no_data = "No Vaccination Data"
    expected = [(no_data, no_data, 2, 2 / 3, 15.5), (no_data, "Dose 3", 1, 1 / 3, 40.0)]
    assert_rows_equal(run("dose_state_transitions", **THREE_COURSES), expected)


def test_cohort_overlap(run):
    cohorts = [
        (ANN, "B | a"),
        (ANN, "A||No Data"),
        (BOB, "a"),
        (BOB, "c"),
        (CAT, "A"),
        (CAT, None),
    ]
    result = run(
        "cohort_overlap",
        accrual_visits=[(pid, 1, 0, cohort) for pid, cohort in cohorts],
    )
    cohort_sizes = [("a", "a", 3, 1.0), ("b", "b", 1, 1.0), ("c", "c", 1, 1.0)]
    assert_rows_equal(
        result, [*cohort_sizes, ("a", "b", 1, 1 / 3), ("a", "c", 1, 1 / 3)]
    )


def test_cohort_history(run):
    cohorts = [
        (1, "A"),
        (2, "No Data"),
        (4, "A"),
        (5, "A"),
        (5, "a"),
        (6, "A"),
        (7, None),
    ]
    result = run(
        "cohort_history", accrual_visits=[(ANN, n, 0, cohort) for n, cohort in cohorts]
    )
    expected = [(1, "A", 1, 4, False), (2, "a", 5, 5, False), (3, "A", 6, 6, True)]
    assert_rows_equal(result, [(ANN, *row) for row in expected])


def test_enrolment_curve(run):
    result = run(
        "enrolment_curve",
        participants=[(ANN, date(2019, 1, 1)), (BOB, date(2021, 1, 31)), (CAT, None)],
        accrual_participants=[
            (ANN, date(2021, 1, 9)),
            (BOB, None),
            ("11_000009", SUNDAY),
        ],
    )
    weeks = [(3, 2, 2, 2), (10, 0, 2, 2), (17, 0, 2, 2), (24, 0, 2, 2), (31, 1, 3, 1)]
    assert_rows_equal(
        result, [("11", date(2021, 1, day), *counts) for day, *counts in weeks]
    )


def test_data_issue_report(run):
    result = run(
        "data_issue_report",
        participants=[(ANN, SUNDAY), (BOB, SUNDAY)],
        accrual_participants=[(BOB, None)],
        submitted_visits=[("v", ANN, 1, 0)],
        accrual_visits=[
            (BOB, 1, 0, None, None, "NAN"),
            (BOB, 1, 0, None, None, " 4.5 "),
        ],
        accrual_doses=[
            (ANN, 1, "Dose 3", None, "Not reported"),
            (BOB, 1, "Dose 3", None, "n/a"),
        ],
        test_reports=[
            (ANN, None, None, "3"),
            (BOB, None, None, "N/A"),
            (CAT, "PCR", None, "1"),
        ],
    )
    expected = [
        (ANN, "doses_without_visits"),
        (ANN, "null_test_status"),
        (BOB, "missing_anchor"),
        (BOB, "bad_number"),
        (BOB, "duplicate_accrual_visit"),
        (CAT, "test_without_visit"),
    ]
    assert_rows_equal(result, expected)
