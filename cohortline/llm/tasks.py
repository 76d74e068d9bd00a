"""Run this package's NumPy code over Arrow batches without installing the package on executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import cohortline
from cohortline.sources.files import SharedPath, TemporaryFolder
from cohortline.sources.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]

# Keep batches small: both the JVM and the Python worker hold several in off-heap memory.
BATCH_BYTES = 2**24

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIPPED_TO: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    prepare_session(df.sparkSession)

    def call(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            yield from func(batches)

    return df.mapInArrow(call, schema)


def call_on_batches(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to the given columns as an Arrow UDF that returns ``return_type``."""
    prepare_session(SparkSession.active())

    def call(*arrays: pa.Array) -> pa.Array:
        with _release_memory_on_exit():
            return func(*arrays)

    return F.arrow_udf(call, return_type)(*columns)


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    _ship_library(spark)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release unused Arrow memory on exit.

    Python workers are reused and would otherwise retain the peak memory of earlier stages.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and ship them to the executors, once per application.

    Skipped when the library is running from a zip, since the executors already have it.
    """
    root = Path(cohortline.__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _SHIPPED_TO or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    folder = TemporaryFolder(
        spark, f"{get_shared_folder(spark)}/cohortline/code"
    ).location
    zip_path = SharedPath(spark, f"{folder}/cohortline-{Path(folder).name}.zip")
    zip_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())
    _SHIPPED_TO.add(app_id)
