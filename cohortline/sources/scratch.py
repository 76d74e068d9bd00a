"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.sources.files import SharedPath, TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 8 * 1024 * 1024

_FOLDERS_IN_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("folders_in_scope")


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_session(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cohortline-"))
    return context.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a job whose caller did not specify one."""
    return f"{get_shared_folder(spark)}/cohortline/output/{uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` or application exits."""
    return _create_folder(spark).location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's temporary folders on exit so long-running jobs do not accumulate them."""
    created_folders: list[TemporaryFolder] = []
    token = _FOLDERS_IN_SCOPE.set(created_folders)
    try:
        yield
    finally:
        _FOLDERS_IN_SCOPE.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them back.

    This truncates the lineage, and the result survives executor loss.
    """
    return _write_and_read(rows, f"{create_temporary_folder(rows.sparkSession)}/rows")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join's lookup side and add a broadcast hint if it is small enough on disk."""
    folder = SharedPath(
        rows.sparkSession, f"{create_temporary_folder(rows.sparkSession)}/rows"
    )
    materialized_df = _write_and_read(rows, folder.location)
    return (
        F.broadcast(materialized_df)
        if folder.size() <= MAX_BROADCAST_BYTES
        else materialized_df
    )


class IterationCheckpointer:
    """Checkpoints loop iterations, deleting each checkpoint once the next is written."""

    def __init__(self) -> None:
        self._last: TemporaryFolder | None = None

    def hand_on(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows. The DataFrame returned by the previous call becomes unreadable."""
        folder = _create_folder(rows.sparkSession)
        materialized_df = _write_and_read(rows, f"{folder.location}/rows")
        if self._last:
            self._last.discard()
        self._last = folder
        return materialized_df


def _create_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/cohortline/work")
    _FOLDERS_IN_SCOPE.get([]).append(folder)
    return folder


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
