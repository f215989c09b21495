"""Directory and metadata file utilities for any Hadoop-compatible file system."""

import json
import secrets
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import DataFrameWriter, SparkSession


class Directory:
    """A directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._location)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._location.suffix(f"/_draft-{uuid.uuid4().hex}")
        target_path = self._location.suffix(f"/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has created {self.path}/{name}")


class ScratchDirectory(Directory):
    """A new, randomly named directory. Only this type of directory supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, unique_path(parent))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._location, True)


class CommitLog:
    """An append-only log of JSON entries, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Directory(spark, path)

    def last_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def read(self, version: int) -> Any:
        """Read the entry for a version."""
        return self.folder.read_json(_entry_filename(version))

    def add(self, version: int, entry: Any) -> None:
        """Append an entry. Fails if another writer has already committed this version."""
        self.folder.create_json(_entry_filename(version), entry)

    def _is_free(self, version: int) -> bool:
        return not self.folder.has(_entry_filename(version))


def unique_path(parent: str) -> str:
    """Return a unique path under `parent`."""
    return f"{parent.rstrip('/')}/{uuid.uuid4().hex}"


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer for append mode.

    Files are staged under a random application attempt ID. With the default ID, the commit would
    also publish any staged files left behind by a killed run.
    """
    attempt_id = 1 + secrets.randbits(30)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def _entry_filename(version: int) -> str:
    return f"{version:010d}.json"
