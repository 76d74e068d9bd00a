"""Tests for tiled top-k search, checked against brute-force pairwise scoring."""

import math
import random
from operator import mul

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortline.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from cohortline.llm.search import ExactSearch
from tests.llm.texts import make_arrow_table, read_parquet_rows
from tests.support.compare import assert_rows_equal


def make_vectors_df(spark, rows, element_type=pa.int64()):
    table = make_arrow_table(rows, vec_id=pa.int64(), embedding=pa.list_(element_type))
    return spark.createDataFrame(table).withColumns(
        {"score": F.lit(0), "shard": F.lit(0)}
    )


def brute_force_top_k(queries, candidates, k, exclude_self=True):
    for query_id, query in queries:
        negated_scores = [
            (-max(-(2**63), min(sum(map(mul, query, vector)), 2**63 - 1)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_self
        ]
        for rank, (negated_score, vec_id) in enumerate(
            sorted(negated_scores)[:k], start=1
        ):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "largest, skip_own", [(1, True), (1, False), (2**29, True), (2**32, True)]
)
def test_many_tiles_with_ties_and_large_values(spark, largest, skip_own):
    rng = random.Random(largest)
    rows = [
        (
            vec_id,
            [
                rng.randint(-largest, largest)
                for _ in range(rng.choice([0, 2, 3, 3, 3]))
            ],
        )
        for vec_id in range(-40, 50)
    ]
    search = ExactSearch(k=4, tile_side=9, fan_in=3)
    actual = search.search(
        make_vectors_df(spark, rows[::4]),
        make_vectors_df(spark, rows + rows[:3]),
        skip_own,
    )
    assert_rows_equal(actual, brute_force_top_k(rows[::4], rows, 4, skip_own))


def test_skips_invalid_vectors_and_handles_empty_tiles(spark):
    valid_rows = [(1, [0.5, 1.0]), (2, [2.0, -0.25]), (3, [0.0, 0.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors = make_vectors_df(spark, valid_rows + invalid_rows, pa.float32())
    actual = ExactSearch(k=5, tile_side=1).search(vectors, vectors)
    assert_rows_equal(actual, brute_force_top_k(valid_rows, valid_rows, 5))


@pytest.mark.parametrize(
    "queries, candidates", [([], [(1, [1])]), ([(1, [1])], []), ([], [])]
)
def test_empty_tables(spark, queries, candidates):
    assert (
        ExactSearch()
        .search(make_vectors_df(spark, queries), make_vectors_df(spark, candidates))
        .collect()
        == []
    )


def test_high_dimensional_vectors_use_fewer_rows_per_tile(spark):
    rng = random.Random(0)
    rows = [(n, rng.choices(range(-99, 99), k=4_096)) for n in range(40)]
    vectors = make_vectors_df(spark, rows)
    search = ExactSearch(k=3, side_bytes=2**18)
    assert search._parts(vectors) == 5
    assert_rows_equal(search.search(vectors, vectors), brute_force_top_k(rows, rows, 3))


def test_query_matches_brute_force(spark, small_dir):
    source_rows = read_parquet_rows(small_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in source_rows
    ]
    queries = [row for row in rows if row[0] % 50 == 0]
    assert_rows_equal(
        nearest_embeddings(spark, small_dir), brute_force_top_k(queries, rows, 5)
    )


def test_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_rows_equal(nearest_embeddings(spark, small_dir), expected)
