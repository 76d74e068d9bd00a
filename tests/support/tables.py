"""Helpers for writing test rows as study tables."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortline.sources.schemas import INPUT_TABLES

EARLY = datetime(2021, 1, 1)
LATE = datetime(2023, 6, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write tuples in schema order. Omitted columns default to null, or ``EARLY`` for ``loaded_at``."""
    columns = INPUT_TABLES[name].columns
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    records = [
        {"loaded_at": EARLY, **dict(zip(columns, map(_float_to_decimal, row)))}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_study(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables, empty where no rows are given, and return the directory path."""
    assert set(tables) <= set(INPUT_TABLES)
    for name in INPUT_TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def _float_to_decimal(value: object) -> object:
    return Decimal(str(value)) if isinstance(value, float) else value
