"""Stream uploads from a landing folder, and replay existing tables as a series of uploads."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortline.functions.columns import fill_null
from cohortline.functions.dates import epoch_micros
from cohortline.operators.frames import union_by_name
from cohortline.parallel import run_concurrently
from cohortline.sources.files import SharedPath
from cohortline.sources.schemas import INPUT_TABLES
from cohortline.sources.scratch import create_temporary_folder
from cohortline.sources.study import Study

DELIVERIES = 3

_ROWS_PER_STATE_PARTITION = 100_000


def read_uploads(spark: SparkSession, table_name: str, landing_dir: str) -> DataFrame:
    """Stream an input table's Parquet files from a landing folder and its subfolders."""
    # By default Spark skips files a week older than the newest, but uploads can be months late.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.schema(INPUT_TABLES[table_name].ddl).parquet(landing_dir)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    study: Study,
    table_names: list[str],
    job: Callable[..., DataStreamWriter],
    num_deliveries: int = DELIVERIES,
) -> None:
    """Replay whole tables through ``job(*streams)`` in load-time order.

    The load-time range is split into equal periods shared by all tables. After each period's files
    land, the query is restarted and must recover from its checkpoint alone.
    """
    load_times = union_by_name(
        study.table(name).select("loaded_at") for name in table_names
    )
    spark = load_times.sparkSession
    temp_dir = create_temporary_folder(load_times.sparkSession)
    min_time, max_time = (
        fill_null(epoch_micros(agg("loaded_at")), 0) for agg in (F.min, F.max)
    )
    row_count, start, span = load_times.agg(
        F.count("*"), min_time, max_time - min_time
    ).first()
    period = F.floor((epoch_micros("loaded_at") - start) / (span // num_deliveries + 1))

    def stage_uploads(name: str) -> None:
        uploads = study.table(name).withColumn("period", period)
        uploads.write.partitionBy("period").parquet(f"{temp_dir}/held/{name}")
        SharedPath(spark, f"{temp_dir}/landed/{name}").make_folder()

    run_concurrently(spark, [partial(stage_uploads, name) for name in table_names])
    session = _create_sized_session(spark, row_count)
    writer = job(
        *[
            read_uploads(session, name, f"{temp_dir}/landed/{name}")
            for name in table_names
        ]
    )
    for period_index in range(num_deliveries):
        for name in table_names:
            staged_path = SharedPath(
                spark, f"{temp_dir}/held/{name}/period={period_index}"
            )
            if staged_path.exists():
                staged_path.move_to(
                    SharedPath(spark, f"{temp_dir}/landed/{name}/{period_index}")
                )
        run_available_now(writer)


def _create_sized_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Create a session with the same config, capping state partitions based on the row count.

    Spark cannot coalesce state partitions as it does batch shuffles, and each writes its own files.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, 2 + row_count // _ROWS_PER_STATE_PARTITION)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    # Skip no-data micro-batches: the next delivery follows immediately and evicts old state anyway.
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
    return session
