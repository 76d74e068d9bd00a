"""Visit timelines, sample tables and study reports for a vaccine-response study, on Spark."""

from cohortline.sources.study import Study

__all__ = ["Study"]
