"""Hadoop FileSystem wrappers for file operations that Spark's readers and writers lack."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(raw_path)
        self.uri: str = self._path.toString().rstrip("/")

    def fresh(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        return OwnFolder(self, prefix)

    def child(self, name: str) -> "Folder":
        """Return a handle to a subfolder, which need not exist."""
        return Folder(self.spark, f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._system.exists(self._file(name))

    @contextmanager
    def replacing(self, names: Iterable[str]) -> Iterator[str]:
        """Yield the URI of a staging folder whose named subfolders replace this folder's.

        The swap runs only if the block succeeds, and uses only renames. Existing subfolders are
        moved under `_replaced`, which Spark's readers ignore, rather than deleted.
        """
        staging = self.fresh("_draft-")
        try:
            yield staging.uri
            if existing := [name for name in names if self.has(name)]:
                self._move(existing, self.child("_replaced").fresh(""))
            staging._move(names, self)
        finally:
            staging.remove()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._file(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a small file. If it exists, leave it unchanged and return False."""
        target = self._file(name)
        temp_path = self._file(f"_draft-{uuid.uuid4().hex}")
        if self._system.exists(target):
            return False
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._system.exists(target) and self._system.rename(
            temp_path, target
        )

    def file_sizes(self) -> Iterator[int]:
        """Yield the sizes of non-empty files recursively, listing each folder lazily."""
        pending = [self._path]
        while pending:
            for entry in self._system.listStatus(pending.pop()):
                if entry.isDirectory():
                    pending.append(entry.getPath())
                elif size := entry.getLen():
                    yield size

    def _move(self, names: Iterable[str], target: "Folder") -> None:
        for name in names:
            if target.has(name) or not self._system.rename(
                self._file(name), target._file(name)
            ):
                raise OSError(f"Could not move {name} from {self.uri} to {target.uri}")

    def _file(self, name: str):
        return self._hadoop_path(self._path, name)


class OwnFolder(Folder):
    """A folder created by the current run, and therefore the only kind it may delete."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._system.deleteOnExit(self._path)
