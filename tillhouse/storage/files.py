"""Basic file operations for any file system Spark can write to."""

from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.path = path.rstrip("/")
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    @cached_property
    def absolute(self) -> str:
        """The fully qualified path, which resolves identically in every session."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, without recursing."""
        if not self._files.exists(self._root):
            return []
        entries = self._files.listStatus(self._root)
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._files.exists(self._child(name))

    def create(self, name: str) -> bool:
        """Create an empty file if it does not exist, and return whether it was created."""
        return self._files.createNewFile(self._child(name))

    def write(self, name: str, content: str | bytes = "") -> None:
        """Create or overwrite a small file."""
        with closing(self._files.create(self._child(name), True)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def read(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def written_at(self, name: str) -> float:
        """Return a file's modification time in seconds since the Unix epoch."""
        return self._files.getFileStatus(self._child(name)).getModificationTime() / 1000

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
