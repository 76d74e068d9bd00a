"""All predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from cohortline.models.dose_days import impute_dose_days
from cohortline.models.dose_history import best_dose_history
from cohortline.models.dropout import dropout_risk_model
from cohortline.models.hazard import infection_hazard_model
from cohortline.models.positivity import positivity_model
from cohortline.models.raking import raked_donor_weights
from cohortline.models.vial_loss import vial_loss_model
from cohortline.models.visit_patterns import visit_pattern_clusters
from cohortline.models.void_comments import suggest_void_comments
from cohortline.plans.infections.exposure import visit_exposure_history
from cohortline.plans.infections.follow_up import (
    incidence_by_dose_count,
    time_to_infection_curve,
)
from cohortline.plans.infections.matching import matched_controls
from cohortline.plans.master_data.anchors import sync_anchor_dates
from cohortline.plans.master_data.cohorts import sanitize_visit_updates, sync_cohorts
from cohortline.plans.master_data.offsets import refresh_offsets
from cohortline.plans.master_data.repair import repair_master_data
from cohortline.plans.participation.attendance import (
    dose_state_transitions,
    follow_up_gaps,
    visit_retention,
)
from cohortline.plans.participation.cohorts import cohort_history, cohort_overlap
from cohortline.plans.participation.weekly import (
    enrolment_curve,
    weekly_vaccination_coverage,
)
from cohortline.plans.quality.alignment import align_visits_by_day
from cohortline.plans.quality.comments import (
    frequent_vial_comments,
    near_miss_void_comments,
    quarantine_void_records,
)
from cohortline.plans.quality.feeds import dose_feed_conflicts, feed_visit_drift
from cohortline.plans.quality.issues import data_issue_report
from cohortline.plans.quality.links import (
    broken_reference_audit,
    specimen_mixup_clusters,
)
from cohortline.plans.quality.sites import site_data_quality
from cohortline.plans.refresh.rehearsals import (
    erase_withdrawn_participants,
    incremental_study_refresh,
    incremental_timeline_refresh,
    refresh_error_report,
    research_data_release,
    resume_stopped_refresh,
    site_correction_ledger,
    staged_event_order,
    staged_increment,
    staged_sample_totals,
    study_refresh_run,
    timeline_change_log,
    upsert_sample_collection,
    upsert_visit_timeline,
)
from cohortline.plans.samples.collection import quantity_adjustments, sample_collection
from cohortline.plans.samples.crosstab import pivot_specimen_counts, specimen_crosstab
from cohortline.plans.samples.custody import (
    specimen_vial_provenance,
    vial_custody_export,
)
from cohortline.plans.samples.planned import clean_planned_quantities
from cohortline.plans.samples.receipts import (
    approx_receipt_delay_quantiles,
    shipment_backlog,
    vial_discrepancies,
)
from cohortline.plans.samples.stock import serum_pick_list, vial_audit_sample
from cohortline.plans.samples.summaries import (
    approx_donor_counts,
    sample_availability_cube,
    sample_fulfilment_rollup,
    top_serum_series,
)
from cohortline.plans.samples.totals import visit_sample_totals
from cohortline.plans.timeline.build import visit_vaccination_timeline
from cohortline.plans.timeline.doses import reconcile_doses
from cohortline.plans.timeline.events import (
    participant_event_order,
    shots_hidden_by_look_back,
    visit_dose_state,
)
from cohortline.plans.timeline.infection_tests import (
    assign_tests_to_visits,
    dose_before_test,
    visit_test_timeline,
)
from cohortline.plans.timeline.visits import (
    align_visits,
    numbered_visits,
    participant_universe,
)
from cohortline.plans.vaccination.specimens import (
    doses_around_specimen,
    paired_dose_samples,
)
from cohortline.streaming.doses import stream_latest_dose, stream_new_doses
from cohortline.streaming.monitoring import (
    stream_test_positivity,
    stream_upload_sessions,
)
from cohortline.streaming.receipts import (
    stream_received_totals,
    stream_vial_receipt_match,
)
from cohortline.streaming.visits import (
    stream_first_visit_offsets,
    stream_timeline_upsert,
)

__all__ = [
    # Visit timeline
    "visit_vaccination_timeline",
    "reconcile_doses",
    "participant_event_order",
    "visit_dose_state",
    "shots_hidden_by_look_back",
    "assign_tests_to_visits",
    "dose_before_test",
    "visit_test_timeline",
    "numbered_visits",
    "align_visits",
    "participant_universe",
    # Samples
    "sample_collection",
    "quantity_adjustments",
    "pivot_specimen_counts",
    "specimen_crosstab",
    "specimen_vial_provenance",
    "vial_custody_export",
    "clean_planned_quantities",
    "vial_discrepancies",
    "shipment_backlog",
    "approx_receipt_delay_quantiles",
    "serum_pick_list",
    "vial_audit_sample",
    "sample_fulfilment_rollup",
    "sample_availability_cube",
    "top_serum_series",
    "approx_donor_counts",
    "visit_sample_totals",
    # Master data
    "sync_anchor_dates",
    "sync_cohorts",
    "sanitize_visit_updates",
    "refresh_offsets",
    "repair_master_data",
    "study_refresh_run",
    "resume_stopped_refresh",
    "upsert_visit_timeline",
    "upsert_sample_collection",
    "timeline_change_log",
    "incremental_timeline_refresh",
    "incremental_study_refresh",
    "refresh_error_report",
    "research_data_release",
    "erase_withdrawn_participants",
    "staged_sample_totals",
    "staged_event_order",
    "staged_increment",
    # Data quality
    "align_visits_by_day",
    "quarantine_void_records",
    "near_miss_void_comments",
    "frequent_vial_comments",
    "feed_visit_drift",
    "dose_feed_conflicts",
    "data_issue_report",
    "broken_reference_audit",
    "specimen_mixup_clusters",
    "site_data_quality",
    "site_correction_ledger",
    "doses_around_specimen",
    "paired_dose_samples",
    "incidence_by_dose_count",
    "time_to_infection_curve",
    "matched_controls",
    "visit_exposure_history",
    # Participation
    "follow_up_gaps",
    "visit_retention",
    "dose_state_transitions",
    "cohort_overlap",
    "cohort_history",
    "enrolment_curve",
    "weekly_vaccination_coverage",
    # Streams
    "stream_new_doses",
    "stream_latest_dose",
    "stream_test_positivity",
    "stream_upload_sessions",
    "stream_received_totals",
    "stream_vial_receipt_match",
    "stream_first_visit_offsets",
    "stream_timeline_upsert",
    # Models
    "impute_dose_days",
    "best_dose_history",
    "dropout_risk_model",
    "infection_hazard_model",
    "positivity_model",
    "raked_donor_weights",
    "vial_loss_model",
    "visit_pattern_clusters",
    "suggest_void_comments",
]
