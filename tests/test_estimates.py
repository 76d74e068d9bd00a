"""Tests comparing models that have a unique solution with reference fits on the raw rows."""

import warnings
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortline import queries
from cohortline.models import raking
from cohortline.models.newton import NoSingleMaximumWarning, maximize_likelihood
from cohortline.models.positivity import PREDICTORS, logistic_likelihood
from tests.support.compare import assert_rows_equal, select
from tests.support.plans import count_operators

pytestmark = pytest.mark.filterwarnings(
    "error::cohortline.models.newton.NoSingleMaximumWarning"
)


@pytest.fixture(params=["medium_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_positivity_coefficients_maximize_likelihood(spark, folder):
    observations_sql = """
        WITH days AS (
            SELECT participant_id, offset_value, floor(raw_day - offset_value) AS day,
                bool_or(is_positive) AS outcome
            FROM parsed_tests JOIN first_visit_offset USING (participant_id)
            WHERE (is_positive OR is_negative) AND day IS NOT NULL
            GROUP BY ALL
        )
        SELECT 1, count(shot_day), coalesce(day - max(shot_day - offset_value), 0) / 100, outcome
        FROM days d LEFT JOIN shot_days s
            ON s.participant_id = d.participant_id AND shot_day - offset_value <= day
        GROUP BY d.participant_id, day, outcome
    """
    definitions = ("parsed_tests", "first_visit_offset", "shot_days")
    observations = np.array(select(folder, observations_sql, *definitions), dtype=float)
    predictors = observations[:, :3]
    outcome = observations[:, 3]
    expected = np.zeros(3)
    for _ in range(25):
        probability = 1 / (1 + np.exp(-predictors @ expected))
        information_matrix = (
            predictors.T * (probability * (1 - probability)) @ predictors
        )
        expected += np.linalg.solve(
            information_matrix, predictors.T @ (outcome - probability)
        )

    terms, coefficients, counts = zip(
        *queries.positivity_model(spark, folder).collect()
    )
    assert terms == ("intercept", "shots", "hundred_days_since_shot")
    assert coefficients == pytest.approx(expected, abs=1e-8)
    assert set(counts) == {len(observations)}


def test_hazard_ratios_have_zero_partial_likelihood_gradient(spark, folder):
    with warnings.catch_warnings(record=True) as caught_warnings:
        warnings.simplefilter("always")
        terms, ratios, infections = zip(
            *queries.infection_hazard_model(spark, folder).collect()
        )
    # The hazard ratio of an exposure with no infections tends to zero without reaching it.
    assert any(w.category is NoSingleMaximumWarning for w in caught_warnings) == (
        0 in infections
    )
    assert terms == ("one_shot", "two_shots", "three_or_more")

    at_risk, events = defaultdict(lambda: np.zeros(4)), []
    for _, site, day, shots, is_infection in select(
        folder, "FROM followed_days", "followed_days"
    ):
        at_risk[site, day][shots] += (1.0, *ratios)[shots]
        events += [(site, day, shots)] * is_infection
    observed = np.bincount([shots for *_, shots in events], minlength=4)
    expected = sum(
        at_risk[site, day] / at_risk[site, day].sum() for site, day, _ in events
    )
    assert list(infections) == list(observed[1:])
    assert expected == pytest.approx(observed, abs=1e-6)


def test_underdetermined_models_still_return_results(spark, study_dir):
    participant_ids = ("11_000001", "11_000002")
    data_dir = study_dir(
        submitted_visits=[
            (f"{pid}{day}", pid, 1, day) for pid in participant_ids for day in (0, 9)
        ],
        test_reports=[
            (participant_ids[0], "Positive", None, "5"),
            (participant_ids[1], "Negative", None, "5"),
        ],
    )
    with pytest.warns(NoSingleMaximumWarning, match="undetermined"):
        assert_rows_equal(
            queries.positivity_model(spark, data_dir).select("observations"), [(2,)] * 3
        )
    with pytest.warns(NoSingleMaximumWarning, match="undetermined"):
        assert_rows_equal(
            queries.infection_hazard_model(spark, data_dir).select("infections"),
            [(0,)] * 3,
        )
    assert_rows_equal(
        queries.visit_pattern_clusters(spark, data_dir).select("cluster_id"), [(0,)] * 2
    )


def test_warns_on_quasi_complete_separation(spark):
    cells = [(0, 0.0, 1.0, 5), (0, 0.0, 0.0, 4), (0, 1.0, 1.0, 2), (0, 1.0, 0.0, 3)]
    cells.append((1, 1.0, 0.0, 6))
    cells_df = (
        spark.createDataFrame(cells, [*PREDICTORS, "outcome", "count"])
        .coalesce(1)
        .cache()
    )
    with pytest.warns(NoSingleMaximumWarning):
        assert maximize_likelihood(cells_df, logistic_likelihood())[1] < -20


def reference_raking_weights(data_dir):
    population_sql = """
        SELECT participant_id, participant_id[:2],
            if(min(cohort) IS NULL, '(none)', split_part(min(cohort), '|', 1)),
            participant_id IN (
                SELECT participant_id FROM parsed_specimens
                WHERE NOT is_void AND lower(specimen_type) = 'serum'
            )
        FROM accrual_visits GROUP BY participant_id
    """
    population = select(data_dir, population_sql, "parsed_specimens")
    weights = {member[:3]: 1.0 for member in population if member[3]}
    for margin in (1, 2) * 20:
        target_totals = Counter(member[margin] for member in population)
        weighted_totals = Counter()
        for donor, weight in weights.items():
            weighted_totals[donor[margin]] += weight
        for donor in weights:
            weights[donor] *= (
                target_totals[donor[margin]] / weighted_totals[donor[margin]]
            )
    return weights


def test_raked_weights_match_reference(spark, folder):
    weights = {
        row[:3]: row.weight
        for row in queries.raked_donor_weights(spark, folder).collect()
    }
    assert weights == pytest.approx(reference_raking_weights(folder), rel=1e-10)


def test_raking_avoids_single_task_margin_aggregation(spark):
    cells_df = spark.range(99).selectExpr(
        "id % 3 site", "id % 5 cohort", "9 people", "2 donors"
    )
    assert not {"Window", "Coalesce"} & set(
        count_operators(raking.rake(cells_df, raking.MARGINS, sweeps=1))
    )
