"""Tests for visit alignment and case-control matching, verified by brute force."""

from datetime import date, timedelta
from functools import cache
from math import inf
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline import queries
from cohortline.operators.skew import HEAVY_ROWS_SETTING
from cohortline.plans.quality.alignment import find_min_cost_pairs
from tests.support.compare import assert_rows_equal, select

day_lists = st.sets(st.integers(-20, 70), max_size=9).map(sorted)


def brute_force_alignment(left, right):
    """Return the minimum cost over all alignments and the maximum pair count at that cost."""

    @cache
    def solve(i, j):
        if i == len(left) or j == len(right):
            return 7 * (len(left) - i + len(right) - j), 0
        moves = [(1, 0, 7, 0), (0, 1, 7, 0), (1, 1, abs(left[i] - right[j]), -1)]
        return min(
            (solve(i + di, j + dj)[0] + cost, solve(i + di, j + dj)[1] + pair_delta)
            for di, dj, cost, pair_delta in moves
        )

    cost, negated_pair_count = solve(0, 0)
    return cost, -negated_pair_count


def assert_optimal_alignment(left, right, pairs):
    for side, days in enumerate((left, right)):
        paired_days = [pair[side] for pair in pairs]
        assert paired_days == sorted(set(paired_days) & set(days))
    cost = sum(abs(a - b) for a, b in pairs) + 7 * (
        len(left) + len(right) - 2 * len(pairs)
    )
    assert (cost, len(pairs)) == brute_force_alignment(left, right)


@settings(max_examples=500, database=None, deadline=None)
@given(day_lists, day_lists)
def test_find_min_cost_pairs_is_optimal(left, right):
    assert_optimal_alignment(left, right, find_min_cost_pairs(left, right))


def test_align_visits_by_day_is_optimal(spark, messy_dir):
    days_sql = """
        SELECT participant_id,
            list(DISTINCT study_day ORDER BY study_day) FILTER (feed = 'submitted'),
            list(DISTINCT study_day ORDER BY study_day) FILTER (feed = 'accrual')
        FROM numbered_visits WHERE study_day IS NOT NULL
        GROUP BY participant_id HAVING count(DISTINCT feed) = 2
    """
    expected = {
        pid: feeds for pid, *feeds in select(messy_dir, days_sql, "numbered_visits")
    }
    result = queries.align_visits_by_day(spark, messy_dir).collect()
    assert sorted(row.participant_id for row in result) == sorted(expected)
    for row in result:
        submitted, accrual = expected[row.participant_id]
        assert (row.submitted_days, row.accrual_days) == (len(submitted), len(accrual))
        assert (row.total_cost, row.pair_count) == brute_force_alignment(
            submitted, accrual
        )
        assert_optimal_alignment(
            submitted, accrual, list(zip(row.paired_submitted, row.paired_accrual))
        )


def test_matches_are_eligible_stable_and_deterministic(spark, study_dir, configure):
    rng = Random(0)
    participants = [f"{rng.choice(['11', '22'])}_{n:06}" for n in range(300)]
    days = {pid: rng.choice([0, 0, rng.randrange(900)]) for pid in participants[:280]}
    results = {
        pid: rng.choice(["Positive", "Negative", "Unclear"]) for pid in participants
    }
    cases, controls = (
        [pid for pid in days if results[pid] == status]
        for status in ("Positive", "Negative")
    )
    anchors = [(pid, date(2021, 1, 3) + timedelta(day)) for pid, day in days.items()]
    test_reports = [
        *results.items(),
        *[(case, "Negative") for case in cases],
        (None, "Positive"),
    ]
    input_dir = study_dir(
        participants=anchors[::2],
        accrual_participants=anchors[1::2],
        test_reports=test_reports,
    )
    matches = queries.matched_controls(spark, input_dir).collect()

    def distance(case, control):
        days_apart = abs(days[case] - days[control])
        return days_apart if case[:2] == control[:2] and days_apart <= 28 else inf

    assert sorted(row.case_id for row in matches) == sorted(cases)
    pairs = [row for row in matches if row.control_id]
    assert (
        0
        < len(pairs)
        == len({row.control_id for row in pairs} & set(controls))
        < len(cases)
    )
    assert all(row.days_apart == distance(row.case_id, row.control_id) for row in pairs)
    match_distances = {
        pid: row.days_apart for row in pairs for pid in (row.case_id, row.control_id)
    }
    for case in cases:
        for control in controls:
            assert distance(case, control) >= min(
                match_distances.get(case, inf), match_distances.get(control, inf)
            )

    configure(HEAVY_ROWS_SETTING, 6)
    assert_rows_equal(queries.matched_controls(spark, input_dir), matches)
