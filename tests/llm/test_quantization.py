"""Tests for distance bounds and product quantization, checked against brute-force k-means."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortline.llm.distance_bounds import Bounds, Points, compute_centroid_drift
from cohortline.llm.quantization import MAX_ERROR, ProductQuantizer
from cohortline.llm.queries import compress_embeddings
from cohortline.operators.skew import HEAVY_ROWS_SETTING
from tests.llm.texts import make_arrow_table, run_reference_sql
from tests.support.compare import assert_rows_equal


def make_vectors_df(spark, rows, *conflicting_columns):
    table = make_arrow_table(rows, vec_id=pa.int64(), embedding=pa.list_(pa.int64()))
    extra_columns = {name: F.lit("extra") for name in conflicting_columns}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def find_nearest_centroid(point, codebook):
    squared_distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in codebook
    ]
    return squared_distances.index(min(squared_distances)), min(squared_distances)


def reference_codebook(points, num_centroids, num_iterations):
    codebook = points[:num_centroids]
    for _ in range(num_iterations):
        labels = [find_nearest_centroid(point, codebook)[0] for point in points]
        for centroid_id in set(labels):
            cluster_points = [
                point for point, label in zip(points, labels) if label == centroid_id
            ]
            codebook[centroid_id] = [
                sum(values) // len(cluster_points) for values in zip(*cluster_points)
            ]
    return codebook


def assert_matches_reference_kmeans(spark, quantizer, rows, *conflicting_columns):
    valid_rows = [row for row in rows if row[1] is not None and None not in row[1]]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = math.ceil(max(len(vector) for _, vector in valid_rows) / quantizer.parts)
    padded = [
        vector + [0] * (quantizer.parts * width - len(vector))
        for _, vector in valid_rows
    ]
    subspaces = [
        [v[n * width : (n + 1) * width] for v in padded] for n in range(quantizer.parts)
    ]
    codebooks = [
        reference_codebook(points, quantizer.entries, quantizer.rounds)
        for points in subspaces
    ]
    expected = []
    for (vec_id, _), subvectors in zip(valid_rows, zip(*subspaces)):
        code, squared_distances = zip(
            *map(find_nearest_centroid, subvectors, codebooks)
        )
        expected.append((vec_id, bytes(code), min(sum(squared_distances), MAX_ERROR)))

    compression = quantizer.compress(make_vectors_df(spark, rows, *conflicting_columns))
    assert compression.codebooks.tolist() == codebooks
    assert_rows_equal(compression.codes, expected)
    return compression


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 12), st.sampled_from([2, 30, 2**61]))
def test_bounds_remain_valid_and_find_nearest_centroid(seed, num_centroids, max_abs):
    rng = np.random.default_rng(seed)
    coordinates = rng.integers(-max_abs, max_abs, (20, 6))
    codebooks = rng.integers(-max_abs, max_abs, (2, num_centroids, 3))
    num_tracked = int(rng.integers(1, num_centroids + 1))
    bounds = Bounds.unknown(40, num_tracked)
    for _ in range(4):
        points = Points.of_vectors(coordinates, codebooks)
        errors, _ = bounds.assign(points)
        for i, point in enumerate(coordinates.reshape(-1, 3).tolist()):
            codebook = codebooks[i % 2].tolist()
            assert (bounds.closest[i, 0], errors[i]) == find_nearest_centroid(
                point, codebook
            )
            lower_bounds = dict(zip(bounds.closest[i], bounds.lower[i]))
            assert sorted(bounds.lower[i]) == list(bounds.lower[i])
            for centroid_id, centroid in enumerate(codebook):
                assert (
                    lower_bounds.get(centroid_id, bounds.lower[i, -1]) ** 2
                    <= find_nearest_centroid(point, [centroid])[1]
                )
        updated_codebooks = codebooks + rng.integers(-1, 2, codebooks.shape) * (
            1 + max_abs // 16
        )
        num_tracked = int(rng.integers(1, num_tracked + 1))
        bounds = bounds.loosened(
            points.books,
            compute_centroid_drift(codebooks, updated_codebooks),
            num_tracked,
        )
        codebooks = updated_codebooks


def test_bounds_prune_most_searches_and_fewer_are_tracked_as_centroids_converge(spark):
    rows = list(
        enumerate(np.random.default_rng(0).integers(-999, 999, (1_500, 4)).tolist())
    )
    compression = assert_matches_reference_kmeans(
        spark, ProductQuantizer(2, 64, rounds=6), rows
    )
    first_depths, *_, last_depths = compression.depths
    assert first_depths[-1] == first_depths.sum() == last_depths.sum() == 3_000
    assert last_depths[-1] < 100 and last_depths[1] > 1_500
    assert (len(first_depths) - 2, len(last_depths) - 2) == (16, 8)


def test_handles_ties_duplicates_and_malformed_rows(spark):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.integers(-2, 2, (200, 6)).tolist(), start=-20))
    rows += [(n, [1] * 6) for n in range(300, 400)] + rows[:3]
    rows += [(-99, None), (-98, [1, None]), (-97, []), (-96, [5]), (None, [-7] * 7)]
    quantizer = ProductQuantizer(parts=3, entries=16, rounds=3)
    assert_matches_reference_kmeans(
        spark, quantizer, rows, "row", "code", "error", "bounds"
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, [3, -4])],
        [
            (1, [2**63 - 1, 0]),
            (2, [-(2**63), 1]),
            (3, [2**63 - 2, 2**62]),
            (4, [2**40, -5]),
        ],
        [(n, [n * i % 17 for i in range(20_000)]) for n in range(5)],
    ],
    ids=["one vector", "huge components", "very long vectors"],
)
def test_extreme_inputs_match_reference(spark, rows):
    assert_matches_reference_kmeans(spark, ProductQuantizer(parts=2, entries=2), rows)


def test_reported_error_equals_squared_reconstruction_error(spark):
    input_vectors = np.random.default_rng(2).integers(-99, 99, (50, 8))
    compression = ProductQuantizer(4, 8).compress(
        make_vectors_df(spark, enumerate(input_vectors.tolist()))
    )
    decoded = compression.decode(F.when(F.col("vec_id") != 7, F.col("code")))
    for vec_id, error, vector in compression.codes.select(
        "vec_id", "error", decoded
    ).collect():
        if vec_id == 7:
            assert vector is None
        else:
            assert ((input_vectors[vec_id] - vector) ** 2).sum() == error


def test_empty_table(spark):
    compression = ProductQuantizer().compress(make_vectors_df(spark, []))
    assert compression.codes.collect() == [] and compression.codebooks.size == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(medium_dir, "embeddings", "compress_embeddings")
    assert_rows_equal(compress_embeddings(spark, medium_dir), expected)


def test_query_rounds_down_skips_invalid_vectors_and_groups_null_labels(
    spark, tmp_path, configure
):
    configure(HEAVY_ROWS_SETTING, 50)
    valid_vectors = np.random.default_rng(3).normal(0, 0.5, (150, 32)).tolist()
    invalid_vectors = [
        None,
        *([value] + [0.0] * 31 for value in (None, math.nan, -math.inf)),
    ]
    rows = [
        (n, v, [None, 1, None, 2][n % 4])
        for n, v in enumerate(invalid_vectors + valid_vectors)
    ]
    table = make_arrow_table(
        rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()), label=pa.int32()
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_reference_sql(tmp_path, "embeddings", "compress_embeddings")
    assert len(expected) == 150
    assert_rows_equal(compress_embeddings(spark, str(tmp_path)), expected)
