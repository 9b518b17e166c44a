"""Manage small control files on the cluster's shared storage through the Hadoop FileSystem API."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in a folder, excluding `_`-prefixed metadata. Return an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    names = (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )
    return sorted(name for name in names if not name.startswith("_"))


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary folder under `parent`. Only that folder is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary folder under `parent`. Only that folder is deleted when the context exits."""
    location = make_temporary_folder(spark, parent, label)
    try:
        yield location
    finally:
        file_system, path = _resolve_hadoop_path(spark, location)
        file_system.delete(path, True)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so that the path resolves the same way outside Spark's readers."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


class Journal:
    """An append-only log stored as numbered JSON files. Entries are immutable and committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._file_system, self._folder = _resolve_hadoop_path(spark, folder)

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        sequence_number = self._count()
        if not sequence_number:
            return None
        stream = self._file_system.open(self._entry(sequence_number))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, entry: dict) -> None:
        """Append an entry. Concurrent writers are not supported."""
        temp_path = self._folder.suffix(f"/draft-{uuid4().hex}")
        write_bytes(self._spark, temp_path.toString(), json.dumps(entry).encode())
        if not self._file_system.rename(temp_path, self._entry(self._count() + 1)):
            raise OSError(f"another job is writing to {self._folder.toString()}")

    def _entry(self, sequence_number: int):
        return self._folder.suffix(f"/{sequence_number:08d}.json")

    def _count(self) -> int:
        """Count entries by exponential search to avoid listing the folder. Relies on contiguous sequence numbers."""
        count, step = 0, 1
        while step:
            if self._file_system.exists(self._entry(count + step)):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count
