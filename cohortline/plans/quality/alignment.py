"""Date-based alignment of the two feeds' visits, so a missing visit does not shift later pairs.

Spark collects each participant's distinct visit days into an array bounded by the date range. The
alignment algorithm is sequential, so it runs per participant in an Arrow UDF.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.parallel import register_pickle_by_value
from cohortline.sources.study import Study

UNPAIRED_COST = 7

register_pickle_by_value(__name__)


def find_min_cost_pairs(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the minimum-cost, order-preserving pairing of two ascending day lists.

    Ties favour more pairs. A pair avoids two unpaired-day penalties and costs the distance between
    its days, so only days within twice ``UNPAIRED_COST`` are considered. This keeps the runtime
    linear in the number of days.
    """
    max_distance = 2 * UNPAIRED_COST
    # best[j] is the best (saving, pair count) within right[:j], with its pairs as a linked list.
    best = [((0, 0), None)]
    for day in left:
        start = bisect_left(right, day - max_distance)
        end = bisect_right(right, day + max_distance)
        best.extend([best[-1]] * (end + 1 - len(best)))
        for j, ((saving, count), path) in enumerate(best[start:end], start=start):
            score = (saving + max_distance - abs(day - right[j]), count + 1)
            candidate = (score, (day, right[j], path))
            best[j + 1] = max(
                best[j + 1], best[j], candidate, key=lambda entry: entry[0]
            )
    pairs, (_, path) = [], best[-1]
    while path:
        left_day, right_day, path = path
        pairs.append((left_day, right_day))
    return pairs[::-1]


def align_visit_days(study: Study) -> DataFrame:
    """Return the minimum-cost alignment for each participant with a dated visit in both feeds."""
    submitted = _distinct_days(study.submitted_visits, study.participants, "raw_day")
    accrual = _distinct_days(
        study.accrual_visits, study.accrual_participants, "study_day"
    )
    submitted_days = F.transform(
        "raw_day", lambda day: day.cast("bigint") - F.col("raw_day")[0]
    )
    align_udf = F.arrow_udf(_align_batch, "array<struct<submitted: int, accrual: int>>")
    aligned = submitted.join(accrual, "participant_id").select(
        "participant_id",
        F.size("raw_day").alias("submitted_days"),
        F.size("study_day").alias("accrual_days"),
        align_udf(submitted_days, "study_day").alias("pairs"),
    )
    unpaired_count = (
        F.col("submitted_days") + F.col("accrual_days") - 2 * F.size("pairs")
    )
    total_cost = F.aggregate(
        "pairs",
        unpaired_count.cast("bigint") * UNPAIRED_COST,
        lambda cost, pair: cost + F.abs(pair["submitted"] - pair["accrual"]),
    )
    return aligned.select(
        "participant_id",
        "submitted_days",
        "accrual_days",
        total_cost.alias("total_cost"),
        F.size("pairs").alias("pair_count"),
        F.col("pairs.submitted").alias("paired_submitted"),
        F.col("pairs.accrual").alias("paired_accrual"),
    )


def _distinct_days(
    visits: DataFrame, participants: DataFrame, day_col: str
) -> DataFrame:
    days = visits.select("participant_id", day_col).dropna()
    day_arrays = days.groupBy("participant_id").agg(
        F.sort_array(F.collect_set(day_col)).alias(day_col)
    )
    return day_arrays.join(participants, "participant_id", "left_semi")


def _align_batch(submitted: pa.Array, accrual: pa.Array) -> pa.Array:
    pair_type = pa.struct([("submitted", pa.int32()), ("accrual", pa.int32())])
    alignments = map(find_min_cost_pairs, submitted.to_pylist(), accrual.to_pylist())
    return pa.array(list(alignments), pa.list_(pair_type))


def align_visits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the two feeds' visits by date instead of by order, with the cost of each alignment."""
    return align_visit_days(Study.read(spark, data_dir))
