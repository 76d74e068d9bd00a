"""Tests for the generic operators, with expected results computed in plain Python."""

from collections import defaultdict
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortline.operators import ordered
from cohortline.operators.asof import join_asof
from cohortline.operators.components import connected_components
from cohortline.operators.copies import repeat_rows
from cohortline.operators.frames import join_colocated_by_prefix, join_salting_nulls
from cohortline.operators.groups import Groups, HeavyGroups
from cohortline.operators.intervals import count_covering_intervals, explode_steps
from cohortline.operators.skew import (
    HEAVY_ROWS_SETTING,
    find_heavy_keys,
    lookup,
    run_per_key,
)
from cohortline.sources import scratch
from tests.support.compare import assert_rows_equal
from tests.support.plans import count_operators

parametrize_group_strategies = pytest.mark.parametrize(
    "groups", [Groups("key"), HeavyGroups("key", tasks=13)], ids=["ordinary", "heavy"]
)


def largest_task_share(df):
    sizes = dict(
        df.groupBy(F.spark_partition_id()).agg(F.count("result")).collect()
    ).values()
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed DataFrame in which half the rows are identical and share one key.

    AQE is disabled so that shuffle partitions are not coalesced.
    """
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HEAVY_ROWS_SETTING, 1000)
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(20_000, numPartitions=8).select(
        key.alias("key"), F.lit(1).alias("time")
    )


@parametrize_group_strategies
def test_window_functions(spark, groups):
    rng = Random(0)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), rng.choice([1, None]), time, value)
        for time, value in enumerate(
            rng.choices([None, 5, -2], weights=[30, 1, 1], k=400)
        )
    ]
    df = spark.createDataFrame(rows, "key string, part int, time int, value int")
    amount = F.coalesce("value", F.lit(0))
    result = (
        groups.sort(df, [F.desc("time")], within=["part"])
        .add(place=ordered.row_number(), so_far=ordered.running_sum(amount))
        .add(
            total=ordered.group_sum(amount),
            before=ordered.previous(F.col("value") * F.col("place")),
            after=ordered.following("value"),
        )
    )

    partitions, expected = defaultdict(list), []
    for row in reversed(rows):
        partitions[row[:2]].append(row)
    for partition in partitions.values():
        non_null = [
            (i, row[3]) for i, row in enumerate(partition, 1) if row[3] is not None
        ]
        for row_num, row in enumerate(partition, 1):
            cumsum = sum(value for i, value in non_null if i <= row_num)
            before = next(
                (value * i for i, value in reversed(non_null) if i < row_num), None
            )
            after = next((value for i, value in non_null if i > row_num), None)
            expected.append(
                (*row, row_num, cumsum, sum(dict(non_null).values()), before, after)
            )
    assert_rows_equal(result.rows, expected)


@parametrize_group_strategies
def test_totals_treat_null_as_a_grouping_value(spark, groups):
    rows = [("a", None, 1), ("a", None, 2), ("a", "x", 4), (None, "x", 8)]
    df = spark.createDataFrame(rows, "key string, part string, value int")
    totals_df = groups.totals(df, within=["part"], total=F.sum("value"))
    assert_rows_equal(
        totals_df.select("value", "total"), [(1, 3), (2, 3), (4, 4), (8, 8)]
    )


@parametrize_group_strategies
@pytest.mark.parametrize("ties_come_before, tied", [(True, (5, 9)), (False, (1, 5))])
def test_as_of_join(spark, groups, ties_come_before, tied):
    schema = "key string, time int"
    events_df = spark.createDataFrame(
        [("a", 1), ("a", 5), ("a", 9), ("a", None), (None, 1)], schema
    )
    expected = [
        ("a", 5, *tied),
        ("a", 0, None, 1),
        ("a", 99, 9, None),
        ("a", 99, 9, None),
        ("a", None, None, None),
        ("b", 5, None, None),
        (None, 5, None, None),
    ]
    df = spark.createDataFrame([row[:2] for row in expected], schema)
    joined_df = join_asof(df, events_df, groups, "time", ties_come_before)
    assert_rows_equal(
        joined_df.select("key", "time", "before.time", "after.time"), expected
    )


def test_skew_detection_finds_only_heavy_keys(lopsided):
    assert_rows_equal(
        find_heavy_keys(lopsided.select("key"), row_limit=1000).keys, [(0,)]
    )
    assert find_heavy_keys(lopsided.select("key"), row_limit=20_000).keys is None


def test_run_per_key_isolates_any_number_of_heavy_keys(spark, configure):
    def add_strategy_name(df, groups):
        return df.withColumn("plan", F.lit(type(groups).__name__))

    configure(HEAVY_ROWS_SETTING, 2)
    df = spark.range(20_000).select((F.col("id") % 7_000).alias("key"))
    result = (
        run_per_key("key", [df], add_strategy_name)
        .groupBy("plan")
        .agg(F.count_distinct("key"))
    )
    assert_rows_equal(result, [("HeavyGroups", 6_000), ("Groups", 1_000)])


def test_chained_heavy_group_totals_read_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    df = spark.range(100).select(
        F.udf(lambda _: rows_read.add(1) or 0, "int")("id").alias("key")
    )
    for col_name in "abc":
        df = HeavyGroups("key", tasks=4).totals(df, **{col_name: F.count("*")})
    assert_rows_equal(df, [(0, 100, 100, 100)] * 100)
    assert rows_read.value == 100


def test_row_number_distributes_heavy_key_duplicates_across_partitions(lopsided):
    def add_row_number(df, groups):
        return groups.sort(df, ["time"]).add(result=ordered.row_number()).rows

    result = run_per_key("key", [lopsided], add_row_number)
    assert largest_task_share(result) < 0.25
    assert_rows_equal(
        result.filter("key = 0").select("result"), [(n,) for n in range(1, 10_001)]
    )


def test_lookup_distributes_heavy_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("result")
    )
    joined_df = lookup(lopsided, lookup_df, "key")
    assert largest_task_share(joined_df) < 0.25
    assert joined_df.filter("result = -key").count() == 20_000


def test_lookup_distributes_null_keys_across_partitions(spark, lopsided):
    df = lopsided.withColumn("key", F.nullif("key", F.lit(0)))
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), F.lit(1).alias("result")
    )
    joined_df = lookup(df, lookup_df, "key", "left").fillna({"result": 0})
    assert largest_task_share(joined_df) < 0.25
    assert_rows_equal(joined_df.groupBy("result").count(), [(0, 10_000), (1, 10_000)])


def test_salted_null_keys_never_match(spark):
    left_df = spark.createDataFrame(
        [(None, "a"), ("a", "b")], "key string, name string"
    )
    right_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    joined_df = join_salting_nulls(left_df, right_df, "key", spread_by=["name"])
    assert_rows_equal(joined_df, [(None, "a", None), ("a", "b", 1)])


def test_prefix_join_colocates_sequential_ids_without_skew(spark):
    ids_df = spark.range(20_000).select(
        F.format_string("pool_%05d", "id").alias("key"), "id"
    )
    joined_df = join_colocated_by_prefix(
        ids_df, ids_df.withColumnRenamed("id", "result"), "key"
    )
    assert joined_df.filter("id = result").count() == 20_000
    assert largest_task_share(joined_df) < 0.25
    prefix_partitions_df = joined_df.select(
        F.floor(F.col("id") / 100), F.spark_partition_id()
    )
    assert prefix_partitions_df.distinct().count() == 200


def test_repeat_rows_across_block_boundaries(spark):
    counts = [1, 9_999, 10_000, 10_001, 25_000]
    repeated_df = repeat_rows(
        spark.createDataFrame([(n,) for n in counts], "n bigint"), "n"
    )
    stats_df = repeated_df.groupBy("n").agg(
        F.count("*"),
        F.count_distinct("copy_number"),
        F.min("copy_number"),
        F.max("copy_number"),
    )
    assert_rows_equal(stats_df, [(n, n, n, 1, n) for n in counts])


def test_count_covering_intervals(spark):
    intervals = [(1, 3), (3, 3), (2, 6), (9, 10), (5, 4), (None, 7)]
    df = spark.createDataFrame(
        [("g", *bounds) for bounds in intervals], "g string, a int, b int"
    )
    result = count_covering_intervals(df, "g", {"open": (F.col("a"), F.col("b"))})
    assert_rows_equal(
        result.select(explode_steps(), "open"),
        enumerate([1, 2, 3, 1, 1, 1, 0, 0, 1, 1], 1),
    )


@pytest.mark.parametrize("edges_per_batch", [3, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(
    spark, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    nodes = [f"n{n:03}" for n in range(200)]
    Random(0).shuffle(nodes)
    path = nodes[:120]
    star = nodes[120:190]
    cycle = nodes[190:]
    edges = [
        *zip(path, path[1:]),
        *[(max(star), node) for node in star] * 2,
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("alone", "alone"),
        ("alone", None),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "a string, b string"), "a", "b"
    )
    assert_rows_equal(
        result,
        [
            (node, min(component))
            for component in (path, star, cycle)
            for node in component
        ],
    )


def test_broadcasts_only_small_tables(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 50_000)
    for row_count, expected_broadcasts in ((10, 1), (100_000, 0)):
        joined_df = spark.range(5).join(
            scratch.broadcast_if_small(spark.range(row_count)), "id"
        )
        assert count_operators(joined_df)["BroadcastExchange"] == expected_broadcasts


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_dir = scratch.create_temporary_folder(spark)
        assert Path(scoped_dir).is_dir()
    assert not Path(scoped_dir).exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
