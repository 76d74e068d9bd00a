"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on storage shared by all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.location)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.location} to {target.location}")

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = SharedPath(self.spark, f"{self.location}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)


class TemporaryFolder(SharedPath):
    """A randomly named temporary folder. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
