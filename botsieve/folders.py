"""File and directory operations using the Hadoop FileSystem API and Spark's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return a child path, which does not have to exist."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        jvm = self.spark._jvm
        matches = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.globStatus(self._location.suffix(f"/{pattern}"))
        )
        # Concatenate the paths in the JVM, as a Py4J round trip per path takes far longer than the listing itself.
        listing = (
            getattr(jvm, "scala.Predef").genericWrapArray(matches).mkString("\n")
            if matches
            else ""
        )
        return [
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n") if path
        ]

    def size_bytes(self) -> int:
        """Return the total size of this path in bytes, including subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to this directory and return its fully qualified URI. The file must not exist yet."""
        qualified_path = self._files.makeQualified(self.child(name)._location)
        stream = self._files.create(qualified_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return qualified_path.toString()

    def read_file(self, name: str) -> bytes:
        """Read a small file in this directory into memory."""
        stream = self._files.open(self.child(name)._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def set_modified(self, epoch_ms: int) -> None:
        """Set the modification time of this path."""
        self._files.setTimes(self._location, epoch_ms, -1)

    def make(self) -> None:
        """Create this directory if it does not exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging path. On success, atomically rename it to ``name`` if anything was written."""
        staging_dir = self.child(f"_unfinished-{uuid.uuid4().hex}")
        yield staging_dir
        if staging_dir.exists():
            staging_dir.move_to(self.child(name))

    def make_temporary_child(self, name: str) -> "Folder":
        """Create a new subdirectory that is deleted when the application exits."""
        child = self.child(name)
        if child.exists() or not self._files.mkdirs(child._location):
            raise OSError(f"cannot create {child.path}")
        self._files.deleteOnExit(child._location)
        return child

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not exist yet."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories that the caller wrote."""
        self._files.delete(self._location, True)
