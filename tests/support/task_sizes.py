"""Helpers for checking that a query's participant partition count scales with its row count."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from cohortline.operators.skew import HEAVY_ROWS_SETTING, TASK_ROWS_SETTING
from tests.support.work import capture_job_metrics

_PARTICIPANT_REPARTITION_PATTERN = re.compile(
    r"hashpartitioning\(participant_id#\d+, (\d+)\), REPARTITION"
)


def assert_participant_partitions_scale(
    spark: SparkSession, query: Callable, study_dir: Callable, configure: Callable
) -> None:
    """Assert that three tasks' worth of visits get three partitions when the session default is one."""
    participant_ids = [f"11_{i:06}" for i in range(30)]
    visits = [(f"{pid} : B01", pid, 1, 0) for pid in participant_ids]
    data_dir = study_dir(
        participants=list(zip(participant_ids)), submitted_visits=visits
    )
    configure("spark.sql.shuffle.partitions", 1)
    configure(TASK_ROWS_SETTING, 10)
    # At this threshold, skew detection samples every row.
    configure(HEAVY_ROWS_SETTING, 200)
    # Disable AQE, which would prune empty stages from the final plan.
    configure("spark.sql.adaptive.enabled", "false")
    with capture_job_metrics(spark) as metrics:
        query(spark, data_dir).collect()
    shuffles = " ".join(
        shuffle["simpleString"] for shuffle in metrics.nodes("Exchange")
    )
    assert set(_PARTICIPANT_REPARTITION_PATTERN.findall(shuffles)) == {"3"}
