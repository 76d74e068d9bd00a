"""Participation reports on enrolment, cohort membership and retention."""
