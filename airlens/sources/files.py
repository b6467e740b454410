"""Hadoop file system operations that the DataFrame API does not provide."""

import hashlib
import json
import secrets
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession


def unique_attempt_options() -> dict[str, str]:
    """Return writer options with a random attempt ID, so one write cannot commit another's files.

    Completed tasks stage their output under the job attempt ID, which Spark leaves at 0. The next append would
    therefore also commit files left by a killed application, and retrying the load would duplicate those rows.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}


class Location:
    """A path on any Hadoop file system: local, HDFS or an object store."""

    def __init__(self, uri: str, path, file_system):
        self.uri = uri
        self._path = path
        self._file_system = file_system

    @staticmethod
    def at(spark: SparkSession, uri: str) -> "Location":
        path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        return Location(
            uri.rstrip("/"),
            path,
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        )

    def __add__(self, suffix: str) -> "Location":
        return Location(self.uri + suffix, self._path.suffix(suffix), self._file_system)

    def __truediv__(self, name: str) -> "Location":
        return self + f"/{name}"

    def qualified(self) -> "Location":
        """Return the fully qualified location, including its URI scheme."""
        path = self._file_system.makeQualified(self._path)
        return Location(path.toString(), path, self._file_system)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def has(self, name: str) -> bool:
        return (self / name).exists()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def signature(self) -> str:
        """Return a checksum of the directory listing. Spark's file names are unique, so any write changes it."""
        jvm = SparkContext._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._path)
        )
        listing = (
            getattr(jvm, "org.apache.commons.lang3.ArrayUtils")
            .toString(paths)
            .strip("{}")
            .split(",")
        )
        return hashlib.sha256("".join(sorted(listing)).encode()).hexdigest()

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")


class TempDirectory(Location):
    """A randomly named temporary directory. It is exclusively owned, so it is the only location that can be deleted."""

    def __init__(self, parent: Location):
        temp_dir = parent / uuid.uuid4().hex
        super().__init__(temp_dir.uri, temp_dir._path, temp_dir._file_system)

    def discard(self) -> None:
        self._file_system.delete(self._path, True)


class JsonStateFile:
    """A small JSON value stored in a file. Reads return ``default`` if the file is missing or partially written."""

    def __init__(self, file: Location):
        self._file = file

    def read(self, default=None):
        try:
            return (
                json.loads(self._file.read_text()) if self._file.exists() else default
            )
        except json.JSONDecodeError:
            return default

    def write(self, value) -> None:
        self._file.write_text(json.dumps(value))
