"""String constants and sentinel values used in the study tables."""

from datetime import date

# Site comments that mark an aliquot as withdrawn (case-insensitive).
ALIQUOT_ERROR_COMMENTS = (
    "Aliquot does not exist; mistakenly included in initial file",
    "Aliquot was unable to be located.",
    "Previously submitted in error",
    "Serum aliquots were not collected and cannot be shipped.",
    "Expiration date not recorded, lot number not recorded; Sample unavailable, used in local experiments",
    "Expiration date not recorded, lot number not recorded; No cells in aliquot; all cells from sample in single aliquot",
)

# Site comments that mark a specimen as withdrawn (case-sensitive).
SPECIMEN_ERROR_COMMENTS = (
    "Previously submitted in error",
    "Biospecimens were not collected.",
)

# Site comments that mark a dose as withdrawn (case-insensitive).
DOSE_ERROR_COMMENTS = (
    "Dose was previously linked to the wrong visit number.",
    "Vaccine Status does not exist, input error",
    "Record previously submitted in error.",
)

# Accepted missing-value markers in a string column that should hold a number.
MISSING_NUMBER_TEXTS = ("N/A", "NAN", "Not Reported", "Not reported")

# Strings that the optional cleanup step converts to null.
NULL_TEXTS = ("", "-10000", "-10000.0")

# The two source feeds and their data status labels in the timeline.
SUBMITTED = "submitted"
ACCRUAL = "accrual"
SUBMITTED_DATA_STATUS = "Submitted_Data: Current"
ACCRUAL_DATA_STATUS = "Accrual Data: Future"

# Vaccination statuses.
UNVACCINATED = "Unvaccinated"
SINGLE_DOSE = "Dose 1 of 1"
FIRST_DOSE = "Dose 1 of 2"
SECOND_DOSE = "Dose 2 of 2"
THIRD_DOSE = "Dose 3"
FIRST_BOOSTER = "Booster 1"
SECOND_BOOSTER = "Booster 2"
THIRD_BOOSTER = "Booster 3"
ADMINISTERED_DOSE_STATUSES = (
    SINGLE_DOSE,
    FIRST_DOSE,
    SECOND_DOSE,
    THIRD_DOSE,
    FIRST_BOOSTER,
    SECOND_BOOSTER,
    THIRD_BOOSTER,
)
PLACEHOLDER_STATUS = "No vaccination event reported"
NO_VACCINATION_DATA = "No Vaccination Data"

# Test result labels. Downstream consumers of the published tables expect these exact spellings.
POSITIVE_TEST = "Postivie Test"
NEGATIVE_TEST = "Negative Test"
LIKELY_POSITIVE = "Likely Postivie"
NO_TEST = "No Test Reported"
NO_BREAKTHROUGH_CLAIM = "No Covid Event Reported"

# Sentinels for missing values in the published tables.
NOT_APPLICABLE = "N/A"
NO_COHORT = "No Data"
UNKNOWN_DAY = -1000
UNKNOWN_QUANTITY = -1
DEFAULT_ANCHOR = date(2000, 1, 1)

# Report labels for a rolled-up dimension and for a missing value.
ALL = "(all)"
NONE = "(none)"

COHORT_SEPARATOR = "|"
