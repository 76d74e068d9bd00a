"""Look up rows by participant, and resolve rows back to their participants.

Samples link to a participant only through a visit, regardless of the participant on their labels.
Both directions therefore follow the foreign keys between visit, specimen, vial and receipt.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators.frames import union_by_name
from cohortline.operators.keys import KeySet
from cohortline.parallel import run_concurrently
from cohortline.sources.schemas import INPUT_TABLES
from cohortline.sources.scratch import materialize, create_temporary_folder
from cohortline.sources.store import Store
from cohortline.sources.study import Study

# Takes (table name, column, keys) and returns the rows whose column value is in the key set.
RowLookup = Callable[[str, str, KeySet], DataFrame]

# Maps each sample table to its (foreign key column, parent table).
_FOREIGN_KEYS = {
    "vial_receipts": ("current_label", "aliquots"),
    "aliquots": ("specimen_id", "biospecimens"),
    "biospecimens": ("visit_id", "submitted_visits"),
}


def build_scan_lookup(study: Study) -> RowLookup:
    """Build a lookup that scans a table once per call, using its existing layout.

    Key range filters are only applied to sorted tables. In load order every page spans nearly all
    IDs, so sorting the keys and testing each row against their ranges would prune nothing.
    """
    filter_by_keys = KeySet.narrow if study.layout.sorted_by_id else KeySet.matching
    return lambda name, column, keys: materialize(
        filter_by_keys(keys, study.table(name), column)
    )


def build_clustered_lookup(
    spark: SparkSession, study: Study, table_names: Sequence[str]
) -> RowLookup:
    """Copy tables once, clustered by join key, so ``select_participant_data`` scans less data."""
    store = Store(spark, create_temporary_folder(spark))
    copies = {
        name: store.table(
            replace(INPUT_TABLES[name], key=(), looked_up_by=_get_join_key(name))
        )
        for name in table_names
    }
    run_concurrently(
        spark,
        [partial(copy.replace, study.table(name)) for name, copy in copies.items()],
    )
    return lambda name, _, keys: copies[name].read(among=keys)


def select_participant_data(lookup: RowLookup, participant_ids: KeySet) -> Study:
    """Return the master data, visits, doses and samples of the given participants."""

    def read_table(name: str) -> DataFrame:
        if name not in _FOREIGN_KEYS:
            return lookup(name, "participant_id", participant_ids)
        foreign_key, parent = _FOREIGN_KEYS[name]
        parent_keys = KeySet(
            filtered_study.table(parent).select(*INPUT_TABLES[parent].key)
        )
        return lookup(name, foreign_key, parent_keys)

    filtered_study = Study(read_table)
    return filtered_study


def find_participant_ids(
    lookup: RowLookup, rows_by_table: Mapping[str, DataFrame]
) -> KeySet:
    """Resolve rows to participant IDs through their foreign keys, ignoring orphaned rows."""
    dfs_by_table = {name: [df] for name, df in rows_by_table.items()}
    for name, (foreign_key, parent) in _FOREIGN_KEYS.items():
        if name in dfs_by_table:
            parent_keys = KeySet(
                union_by_name(dfs_by_table.pop(name)).select(foreign_key)
            )
            dfs_by_table.setdefault(parent, []).append(
                lookup(parent, *INPUT_TABLES[parent].key, parent_keys)
            )
    id_dfs = (
        df.select("participant_id") for dfs in dfs_by_table.values() for df in dfs
    )
    return KeySet(union_by_name(id_dfs).dropna())


def _get_join_key(table_name: str) -> str:
    return (
        _FOREIGN_KEYS[table_name][0]
        if table_name in _FOREIGN_KEYS
        else "participant_id"
    )
