"""Expressions that classify study records, using the input tables' original column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline import vocabulary
from cohortline.functions.columns import first_matching_label, fill_null
from cohortline.functions.text import equals_ignoring_case


def is_void_dose() -> Column:
    """Check whether the site's comment voids the submitted dose."""
    return fill_null(
        equals_ignoring_case("dose_comment", *vocabulary.DOSE_ERROR_COMMENTS), False
    )


def is_void_specimen() -> Column:
    """Check whether the site's comment voids the specimen."""
    return fill_null(
        F.col("specimen_comment").isin(*vocabulary.SPECIMEN_ERROR_COMMENTS), False
    )


def is_void_aliquot() -> Column:
    """Check whether the site's comment voids the aliquot."""
    has_error_comment = equals_ignoring_case(
        "aliquot_comment", *vocabulary.ALIQUOT_ERROR_COMMENTS
    )
    return fill_null(has_error_comment, False)


def has_cohort() -> Column:
    """Check whether the accrual visit has a cohort. An empty string counts as a cohort."""
    return F.col("cohort") != vocabulary.NO_COHORT


def is_placeholder() -> Column:
    """Check whether the dose row is a placeholder indicating nothing to report."""
    return F.col("dose_status").eqNullSafe(vocabulary.PLACEHOLDER_STATUS)


def is_booster() -> Column:
    """Check whether the dose row reports a booster."""
    return F.col("dose_status").startswith("Booster")


def is_shot() -> Column:
    """Check whether the dose row reports an injection rather than a status such as unvaccinated."""
    return F.col("dose_status").startswith("Dose") | is_booster()


def shot_sort_key() -> Column:
    """Build a key that sorts the preferred shot first: by status, then type with nulls last."""
    is_type_null = F.col("vaccine_type").isNull().alias("untyped")
    return F.struct("dose_status", is_type_null, "vaccine_type")


def is_positive_test() -> Column:
    """Check whether the test status contains a positive result."""
    return F.col("test_status").contains("Positive")


def is_negative_test() -> Column:
    """Check whether the test status contains a negative result and no positive result."""
    return F.col("test_status").contains("Negative") & ~is_positive_test()


def classify_test(
    positive_label: str = vocabulary.POSITIVE_TEST,
    negative_label: str = vocabulary.NEGATIVE_TEST,
    likely_label: str = vocabulary.LIKELY_POSITIVE,
) -> Column:
    """Map the test status to its published label, or null if it contains no recognized result."""
    return first_matching_label(
        {
            positive_label: is_positive_test(),
            negative_label: is_negative_test(),
            likely_label: F.col("test_status").contains("Likely"),
        }
    )
