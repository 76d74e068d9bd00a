"""Text and table helpers for the tests. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.definitions import build_sql_definition

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "é", "ñor", "vex", "pli", "do", "an")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 !?",
    "日本語の文章 🙂",
    "a\x00b",
    "two  spaces  ",
]


def make_random_text(
    seed: object, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        make_arrow_table(rows, doc_id=pa.int64(), text=pa.string())
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in extra_columns}
    )


def make_arrow_table(rows: Iterable[tuple], **columns: pa.DataType) -> pa.Table:
    """Convert rows to an Arrow table, which Spark loads faster than a list."""
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def read_parquet_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table without Spark."""
    table = pq.read_table(f"{data_dir}/{name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def run_reference_sql(data_dir: str, table: str, definition: str) -> list[tuple]:
    """Run a SQL definition in DuckDB against a table in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(build_sql_definition(definition)).fetchall()
