"""Joins and material type predicates shared by the sample plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName
from cohortline.functions.records import is_void_aliquot, is_void_specimen
from cohortline.functions.text import equals_ignoring_case
from cohortline.operators.frames import join_colocated_by_prefix
from cohortline.operators.skew import lookup
from cohortline.sources.study import Study


def is_serum(type_col: ColumnOrName) -> Column:
    """Check whether a specimen or received material type is serum (case-insensitive)."""
    return equals_ignoring_case(type_col, "Serum")


def is_pbmc(type_col: ColumnOrName) -> Column:
    """Check whether a specimen or received material type is PBMC (case-insensitive)."""
    return equals_ignoring_case(type_col, "PBMC")


def has_status(status: str) -> Column:
    """Check whether ``vial_status`` equals ``status``, ignoring case; null if it is missing."""
    return equals_ignoring_case("vial_status", status)


def received_serum_volume() -> Column:
    """Return a vial's received serum volume, using ``aliquot_volume`` if its status is "Empty"."""
    serum = is_serum("material_type")
    return (
        F.when(serum & has_status("Empty"), F.col("aliquot_volume"))
        .when(serum & F.col("vial_status").isNotNull(), F.col("received_volume"))
        .otherwise(0)
    )


def get_valid_specimens(study: Study) -> DataFrame:
    """Return the specimens that have not been voided by their site."""
    return study.biospecimens.filter(~is_void_specimen())


def get_valid_aliquots(study: Study) -> DataFrame:
    """Return the aliquots that have not been voided by their site."""
    return study.aliquots.filter(~is_void_aliquot())


def key_receipts_by_aliquot(receipts: DataFrame) -> DataFrame:
    """Rename receipt columns for joining to aliquots on ``aliquot_id``."""
    return receipts.withColumnsRenamed(
        {"current_label": "aliquot_id", "loaded_at": "received_at"}
    )


def with_receipts(vials: DataFrame, study: Study, how: str = "left") -> DataFrame:
    """Join vials to their receipts. The join key is unique on both sides, so there is no skew."""
    return vials.join(key_receipts_by_aliquot(study.vial_receipts), "aliquot_id", how)


def with_specimens_and_receipts(
    vials: DataFrame, specimens: DataFrame, study: Study, how: str = "left"
) -> DataFrame:
    """Left join vials to specimens, and join them to receipts with join type ``how``.

    If vials and receipts are co-located, they are joined first, before a shuffle loses that layout.
    """
    if study.layout.vials_beside_receipts:
        return lookup(
            with_receipts(vials, study, how), specimens, "specimen_id", "left"
        )
    enriched_vials = lookup(
        vials, specimens, "specimen_id", "left", sized_by=study.aliquots
    )
    return with_receipts(enriched_vials, study, how)


def with_receipts_by_specimen(vials: DataFrame, study: Study) -> DataFrame:
    """Left join vials to receipts, partitioned so that grouping by specimen shuffles few rows."""
    if study.layout.vials_beside_receipts:
        return with_receipts(vials, study)
    receipts = key_receipts_by_aliquot(study.vial_receipts)
    num_partitions = study.tasks_for("aliquots", "vial_receipts")
    return join_colocated_by_prefix(vials, receipts, "aliquot_id", num_partitions)
