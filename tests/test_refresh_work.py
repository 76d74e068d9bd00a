"""Tests that refresh aggregations and shuffles use compact rows without losing precision."""

from decimal import Decimal

from cohortline import Study
from cohortline.plans.quality.issues import find_issues
from cohortline.plans.refresh.job import refresh
from cohortline.plans.samples.totals import (
    aggregate_vials_by_specimen,
    aggregate_vials_by_visit,
)
from cohortline.vocabulary import ALIQUOT_ERROR_COMMENTS
from tests.support.work import capture_job_metrics


def test_vial_volumes_are_summed_as_integers(spark, empty_dir):
    totals_df = aggregate_vials_by_specimen(Study.read(spark, empty_dir))
    assert "decimal" not in totals_df.schema.simpleString()


def test_volume_totals_are_exact_beyond_integer_range(spark, study_dir):
    max_volume = Decimal("99999999999999.9999")
    error_comment = min(ALIQUOT_ERROR_COMMENTS)
    volumes = {
        "large": [max_volume] * 25 + [Decimal("0.0003")],
        "negative": [-max_volume] * 25 + [Decimal("-0.0001")],
        "mixed": [max_volume, -max_volume, Decimal("-0.05"), Decimal("0.0001")],
    }
    data_dir = study_dir(
        biospecimens=[
            (f"{visit}{n}", visit, "p", "Serum") for visit in volumes for n in (0, 1)
        ],
        aliquots=[
            (f"{visit}_{n}", f"{visit}{n % 2}", volume, error_comment)
            for visit, vials in volumes.items()
            for n, volume in enumerate(vials)
        ],
    )
    totals_df = aggregate_vials_by_visit(Study.read(spark, data_dir)).select(
        "visit_id", "serum_error"
    )
    assert dict(totals_df.collect()) == {
        visit: sum(vials) for visit, vials in volumes.items()
    }


def test_participant_flags_are_shuffled_as_single_integer(spark, study_dir):
    study = Study.read(
        spark, study_dir(participants=[(f"p{n}",) for n in range(1_000)])
    )
    with capture_job_metrics(spark) as metrics:
        assert not find_issues(study).collect()
    assert 0 < metrics.bytes_shuffled() <= 32 * 1_000


def test_refresh_shuffles_sample_rows_before_aggregating(spark, store, messy_dir):
    with capture_job_metrics(spark) as metrics:
        refresh(Study.read(spark, messy_dir), store)
    shuffles = [
        node
        for node in metrics.nodes("Exchange")
        if "visit_index" in node["simpleString"]
    ]
    assert shuffles and all(
        node["children"][0]["nodeName"] != "SortAggregate" for node in shuffles
    )
