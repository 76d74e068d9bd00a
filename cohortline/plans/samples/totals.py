"""Submitted, received and erroneous sample quantities for each submitted visit."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.functions.records import is_void_aliquot
from cohortline.operators.frames import join_partitioned, join_salting_nulls
from cohortline.plans.samples.vials import (
    is_pbmc,
    is_serum,
    received_serum_volume,
    with_receipts_by_specimen,
)
from cohortline.sources.study import Study

# Output data type of each total column.
TOTAL_TYPES = {
    "serum_submitted": "double",
    "serum_received": "double",
    "serum_error": "double",
    "pbmc_submitted": "bigint",
    "pbmc_received": "bigint",
    "pbmc_error": "double",
}

# Spark sums integers much faster than high-precision decimals, so volumes are converted to
# fixed-point integers. The high and low bits are summed separately to avoid overflow.
_UNITS_PER_ML = 10_000
_LOW_BITS = 30


def aggregate_vials_by_specimen(study: Study) -> DataFrame:
    """Aggregate vial counts and volumes per specimen, for each possible specimen type.

    Pre-aggregating before the type is known reduces each specimen to one row ahead of the join
    with the specimen table. Each volume is a struct of ``high`` and ``low`` fixed-point sums.
    """
    aliquots = study.aliquots.select(
        "aliquot_id",
        "specimen_id",
        "aliquot_volume",
        is_void_aliquot().alias("is_void"),
    )
    aliquot_volume = F.col("aliquot_volume")
    received_volume = F.col("received_volume")
    has_volume = aliquot_volume.isNotNull()
    received_as_serum = has_volume & is_serum("material_type")
    volumes = {
        "volume_if_serum": F.when(
            has_volume, F.greatest(aliquot_volume, received_volume)
        ).otherwise(0),
        "volume_if_untyped": F.when(received_as_serum, received_volume).otherwise(0),
        "void_volume": F.when(F.col("is_void"), aliquot_volume).otherwise(0),
        "serum_received": received_serum_volume(),
    }
    return (
        with_receipts_by_specimen(aliquots, study)
        .withColumns(
            {
                name: _to_fixed_point(name)
                for name in ("aliquot_volume", "received_volume")
            }
        )
        .withColumns(volumes)
        .groupBy("specimen_id")
        .agg(
            F.count("*").alias("vials"),
            *[_subtotal(F.col(name)).alias(name) for name in volumes],
            F.count_if(is_pbmc("material_type")).alias("pbmc_received"),
        )
    )


def aggregate_vials_by_visit(study: Study) -> DataFrame:
    """Aggregate sample totals per visit id in the specimen table, with exact decimal volumes.

    Voided rows are included, and a PBMC specimen without vials counts as one vial.
    """
    vial_totals = aggregate_vials_by_specimen(study)
    num_partitions = study.tasks_for("biospecimens", "aliquots")
    specimens = join_partitioned(
        study.biospecimens, vial_totals, "specimen_id", num_partitions
    )
    has_vials = F.col("vials").isNotNull()
    serum = is_serum("specimen_type")
    pbmc = is_pbmc("specimen_type")
    untyped = F.col("specimen_type").isNull()
    submitted_volume = F.when(serum, F.col("volume_if_serum")).otherwise(
        F.col("volume_if_untyped")
    )
    may_be_serum = has_vials & (serum | untyped)
    return specimens.groupBy("visit_id").agg(
        F.round(_volume_where(may_be_serum, submitted_volume), 1).alias(
            "serum_submitted"
        ),
        F.round(_volume_where(has_vials, F.col("serum_received")), 1).alias(
            "serum_received"
        ),
        _volume_where(has_vials & serum, F.col("void_volume")).alias("serum_error"),
        _sum_where(pbmc, fill_null("vials", 1)).alias("pbmc_submitted"),
        _sum_where(has_vials, F.col("pbmc_received")).alias("pbmc_received"),
        _volume_where(has_vials & pbmc, F.col("void_volume")).alias("pbmc_error"),
    )


def with_sample_totals(
    visits: DataFrame, study: Study, unique_by: list[str]
) -> DataFrame:
    """Join sample totals to visits: zero if a visit has no specimens, null if it has no id."""
    totals = aggregate_vials_by_visit(study)
    num_partitions = study.tasks_for("biospecimens")
    joined = join_salting_nulls(visits, totals, "visit_id", unique_by, num_partitions)
    has_no_specimens = F.col("visit_id").isNotNull() & F.col("pbmc_submitted").isNull()
    return joined.withColumns(
        {
            name: F.when(has_no_specimens, 0).otherwise(F.col(name))
            for name in TOTAL_TYPES
        }
    )


def build_sample_totals(study: Study) -> DataFrame:
    """Return the sample totals for each submitted visit, cast to their output types."""
    visits = with_sample_totals(study.submitted_visits, study, ["visit_id"])
    total_cols = [
        F.col(name).cast(data_type) for name, data_type in TOTAL_TYPES.items()
    ]
    return visits.select("visit_id", *total_cols)


def _sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``.

    Other rows contribute 0, so the sum is null only if every row matches and has a null value.
    """
    return F.sum(F.when(condition, value).otherwise(0))


def _to_fixed_point(volume_col: str) -> Column:
    return (F.col(volume_col).cast("decimal(18,4)") * _UNITS_PER_ML).cast("bigint")


def _subtotal(units: Column) -> Column:
    high = F.shiftright(units, _LOW_BITS)
    low = units.bitwiseAND(2**_LOW_BITS - 1)
    return F.struct(F.sum(high).alias("high"), F.sum(low).alias("low"))


def _volume_where(condition: Column, subtotal: Column) -> Column:
    """Apply ``_sum_where`` to fixed-point subtotals and return the exact volume in millilitres."""
    high, low = (_sum_where(condition, subtotal[field]) for field in ("high", "low"))
    units = high.cast("decimal(19,0)") * 2**_LOW_BITS + low
    return (units * (Decimal(1) / _UNITS_PER_ML)).cast("decimal(38,4)")


def visit_sample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submitted, received and erroneous serum and PBMC totals per submitted visit."""
    return build_sample_totals(Study.read(spark, data_dir))
