"""Track the data quality findings that sites must correct across runs.

The stored ledger is the only state shared between runs. A finding that is no longer detected is
marked resolved and removed from its site's list. If it recurs, it keeps its original ``first_run``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import first_matching_label
from cohortline.functions.text import extract_site_code
from cohortline.operators.frames import union_by_name
from cohortline.plans.per_participant import run_per_participant
from cohortline.plans.quality.issues import find_issues
from cohortline.plans.samples.receipts import find_discrepancies
from cohortline.plans.vaccination.courses import audit_dose_sequences
from cohortline.sources.schemas import TableSchema
from cohortline.sources.scratch import scratch_scope
from cohortline.sources.store import Store, StoredTable
from cohortline.sources.study import Study

NEW, OPEN, RESOLVED = "new", "open", "resolved"

LEDGER = TableSchema(
    "correction_ledger",
    {
        "check_name": "string",
        "record_id": "string",
        "issue": "string",
        "site": "string",
        "first_run": "int",
        "last_run": "int",
        "status": "string",
    },
    key=("record_id", "check_name", "issue"),
)
SITE_LISTS = TableSchema("unresolved_findings", LEDGER.columns)


def list_findings(study: Study) -> DataFrame:
    """Return the distinct issues from all three checks, by participant ID or vial label."""
    dose_audit = run_per_participant(study, audit_dose_sequences, ["submitted_doses"])
    checks = {
        "data_issue_report": (find_issues(study), "participant_id"),
        "dose_sequence_audit": (dose_audit, "participant_id"),
        "vial_discrepancies": (find_discrepancies(study), "current_label"),
    }
    return union_by_name(
        df.select(
            F.col(id_col).alias("record_id"), F.lit(name).alias("check_name"), "issue"
        )
        for name, (df, id_col) in checks.items()
    ).distinct()


def record_findings(study: Study, store: Store, run_number: int) -> DataFrame:
    """Upsert a run's findings into the ledger, write each site's list, and return the full ledger.

    Run numbers must be positive and increasing. Retrying the latest run is idempotent: it only
    completes any unfinished writes.
    """
    ledger = store.table(LEDGER)
    site_lists = store.table(SITE_LISTS)
    metadata = {"run_number": run_number}
    if run_number < max(_get_last_run_number(ledger), 1):
        raise ValueError(
            f"run {run_number} cannot follow run {_get_last_run_number(ledger)}"
        )
    if _get_last_run_number(ledger) < run_number:
        with scratch_scope():
            ledger.upsert(
                _merge_findings(ledger.read(), list_findings(study), run_number),
                metadata,
            )
    entries = ledger.read()
    if _get_last_run_number(site_lists) < run_number:
        unresolved = entries.filter(F.col("status") != RESOLVED)
        site_lists.replace(
            unresolved.hint("rebalance", "site"), metadata, partition_by=["site"]
        )
    return entries


def read_unresolved_findings(store: Store, site: str) -> DataFrame:
    """Read a site's unresolved findings as of the latest run, scanning only its partition."""
    # Partition paths do not distinguish empty strings from nulls. Site codes are never null, so null means empty.
    site_findings = (
        store.table(SITE_LISTS).read().filter(F.col("site").eqNullSafe(site or None))
    )
    return site_findings.fillna({"site": ""})


def _merge_findings(
    ledger: DataFrame, findings: DataFrame, run_number: int
) -> DataFrame:
    entries = ledger.join(
        findings.withColumn("run", F.lit(run_number)), list(LEDGER.key), "full"
    )
    return entries.withColumns(
        {
            "site": extract_site_code("record_id"),
            "first_run": F.coalesce("first_run", "run"),
            "last_run": F.coalesce("run", "last_run"),
            "status": first_matching_label(
                {RESOLVED: F.isnull("run"), NEW: F.isnull("first_run")}, OPEN
            ),
        }
    )


def _get_last_run_number(table: StoredTable) -> int:
    return table.latest().notes.get("run_number", 0)
