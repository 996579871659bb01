"""A minimal Hadoop FileSystem wrapper that works on any storage Spark is configured for."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system; names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a locally mounted file system, not HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    @property
    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._at()).isFile()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._at()).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names matching ``pattern``, fetched from the JVM in a single call."""
        matches = self._fs.globStatus(self._at(pattern))
        if not matches:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        listing = path_seq.mkString("\n")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def rename(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._at(target).getParent())
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def remove(self, name: str) -> None:
        """Delete a file or subfolder. The caller must have created it during this run."""
        self._fs.delete(self._at(name), True)

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f".{name}.{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remember(self, name: str, default_factory: Callable[[], str]) -> str:
        """Return a small file's text, creating the file from ``default_factory()`` if missing."""
        if self.exists(name):
            return self.read_text(name)
        text = default_factory()
        self.write_text(name, text)
        return text

    def temporary_child(self, prefix: str) -> str:
        """Create an empty subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self.create(name)
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def staging_child(self) -> Iterator[str]:
        """Yield the name of a staging subfolder that Spark's readers ignore; delete it on exit."""
        name = f"_staging-{uuid4().hex}"
        try:
            yield name
        finally:
            self.remove(name)
