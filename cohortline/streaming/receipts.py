"""Streaming jobs for vial receipts scanned at the central sample repository."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortline.functions.columns import fill_null
from cohortline.functions.dates import MICROS_PER_SECOND, epoch_micros
from cohortline.operators.frames import union_by_name
from cohortline.operators.keys import KeySet
from cohortline.operators.skew import lookup
from cohortline.parallel import run_concurrently
from cohortline.plans.samples.vials import is_pbmc, received_serum_volume
from cohortline.sources.schemas import VIAL_RECEIPTS, TableSchema
from cohortline.sources.scratch import materialize, create_temporary_folder
from cohortline.sources.store import CommitMetadata, Store, StoredTable
from cohortline.sources.study import Study
from cohortline.streaming.joins import join_streams
from cohortline.streaming.sinks import AppendOnlyTable, for_each_batch
from cohortline.streaming.uploads import replay

# A receipt confirms an aliquot if loaded within these inclusive offsets of the aliquot's load time.
EARLIEST_RECEIPT = timedelta(days=-7)
LATEST_RECEIPT = timedelta(days=60)

RECEIVED_TOTALS = TableSchema(
    "received_totals",
    {
        "visit_id": "string",
        "receipts": "bigint",
        "pbmc_received": "bigint",
        "serum_received": "decimal(38,4)",
    },
    key=("visit_id",),
)
VIAL_VISIT_LOOKUP = TableSchema(
    "placed_vials",
    {
        "current_label": "string",
        "visit_id": "string",
        "aliquot_volume": "decimal(18,4)",
    },
    key=("current_label",),
)
QUARANTINED_RECEIPTS = TableSchema(
    "quarantined_receipts", VIAL_RECEIPTS.columns, VIAL_RECEIPTS.key
)
CONFIRMED_VIALS = TableSchema(
    "confirmed_vials",
    {
        "aliquot_id": "string",
        "specimen_id": "string",
        "received_volume": "decimal(18,4)",
        "delay_seconds": "bigint",
    },
)


def map_vials_to_visits(study: Study) -> DataFrame:
    """Join vials to their visits, keyed by receipt label. Vials without a visit are dropped."""
    specimens = study.biospecimens.select("specimen_id", "visit_id").dropna()
    vial_visits = lookup(study.aliquots, specimens, "specimen_id")
    return vial_visits.withColumnRenamed("aliquot_id", "current_label")


def add_receipts(
    batch: DataFrame, notes: CommitMetadata, vials: StoredTable, store: Store
) -> None:
    """Add a batch of receipts to the stored totals, and quarantine those with no matching visit."""
    vial_visits = vials.read(among=KeySet(batch.select("current_label")))
    receipts = materialize(batch.join(vial_visits, "current_label", "left"))
    matched = receipts.filter(F.isnotnull("visit_id")).select(
        "visit_id",
        F.lit(1).alias("receipts"),
        fill_null(is_pbmc("material_type").cast("int"), 0).alias("pbmc_received"),
        fill_null(received_serum_volume(), 0).alias("serum_received"),
    )
    totals_table = store.table(RECEIVED_TOTALS)
    quarantine = partial(
        store.table(QUARANTINED_RECEIPTS).put, receipts.filter(F.isnull("visit_id"))
    )
    # Committing the totals marks the batch as done, so the quarantine write must finish first.
    _, existing = run_concurrently(
        store.spark,
        [
            quarantine,
            lambda: totals_table.read(among=KeySet(matched.select("visit_id"))),
        ],
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in existing.columns if name != "visit_id"
    ]
    by_visit = union_by_name(
        [existing.withColumn("stored", F.lit(True)), matched]
    ).groupBy("visit_id")
    updated_totals = by_visit.agg(*sum_exprs, F.max("stored").alias("stored"))
    totals_table.put(updated_totals, notes, is_new=F.isnull("stored"))


def maintain_received_totals(
    receipts: DataFrame, study: Study, store: Store
) -> DataStreamWriter:
    """Maintain per-visit receipt and PBMC counts and exact serum volume in ``received_totals``.

    The vial-to-visit lookup table is built once, when the job starts, and bucketed by label.
    """
    vials = Store(store.spark, create_temporary_folder(store.spark)).table(
        VIAL_VISIT_LOOKUP
    )
    vials.replace(map_vials_to_visits(study))
    write_batch = partial(add_receipts, vials=vials, store=store)
    return for_each_batch(receipts, store.table(RECEIVED_TOTALS), write_batch)


def confirm_vials(
    aliquots: DataFrame, receipts: DataFrame, store: Store
) -> DataStreamWriter:
    """Match aliquots to receipts in either arrival order, and append them to ``confirmed_vials``.

    An upload can arrive any time after its load time, so a watermark would lose matches. The join
    has none, so its on-disk state retains three columns for every aliquot and receipt.
    """
    loaded_micros = epoch_micros("loaded_at")
    label = F.col("current_label")
    listings = aliquots.select(
        "aliquot_id", "specimen_id", loaded_micros.alias("listed")
    )
    scans = receipts.select(
        label.alias("aliquot_id"), "received_volume", loaded_micros.alias("scanned")
    )
    delay = (F.col("scanned") - F.col("listed")) / MICROS_PER_SECOND
    is_in_window = delay.between(
        EARLIEST_RECEIPT.total_seconds(), LATEST_RECEIPT.total_seconds()
    )
    matches = join_streams(listings, scans, "aliquot_id").filter(is_in_window)
    confirmed_table = AppendOnlyTable(store, CONFIRMED_VIALS)
    return confirmed_table.append(matches.withColumn("delay_seconds", F.floor(delay)))


def stream_received_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the receipts as a stream, and return each visit's received serum and PBMC totals."""
    study = Study.read(spark, data_dir)
    store = Store(spark)
    replay(
        study,
        ["vial_receipts"],
        partial(maintain_received_totals, study=study, store=store),
    )
    totals = store.table(RECEIVED_TOTALS).read()
    return totals.withColumn(
        "serum_received", F.round("serum_received", 1).cast("double")
    )


def stream_vial_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay aliquots and receipts as two streams, and return the confirmed vials."""
    store = Store(spark)
    job = partial(confirm_vials, store=store)
    replay(Study.read(spark, data_dir), ["aliquots", "vial_receipts"], job)
    return AppendOnlyTable(store, CONFIRMED_VIALS).read()
