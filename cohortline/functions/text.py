"""String expressions for IDs, cohort names and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName
from cohortline.vocabulary import COHORT_SEPARATOR, NULL_TEXTS

SITE_LENGTH = 2
PARTICIPANT_ID_LENGTH = 9


def extract_site_code(identifier: ColumnOrName) -> Column:
    """Extract the site code prefix from a participant, visit, specimen or vial ID."""
    return F.substring(identifier, 1, SITE_LENGTH)


def extract_participant_id(identifier: ColumnOrName) -> Column:
    """Extract the participant ID prefix from a visit, specimen or vial ID."""
    return F.substring(identifier, 1, PARTICIPANT_ID_LENGTH)


def equals_ignoring_case(text: ColumnOrName, *choices: str) -> Column:
    """Check whether the untrimmed string equals any choice, ignoring case. Nulls propagate."""
    return F.lower(text).isin([choice.lower() for choice in choices])


def extract_primary_cohort(cohort: ColumnOrName) -> Column:
    """Extract the first name from a delimited cohort string, without trimming."""
    return F.substring_index(cohort, COHORT_SEPARATOR, 1)


def sanitize_text(text: ColumnOrName) -> Column:
    """Remove ASCII apostrophes, then convert missing-value markers to null."""
    stripped = F.replace(text, F.lit("'"))
    return F.when(~stripped.isin(*NULL_TEXTS), stripped)
