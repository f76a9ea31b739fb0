"""Basic file operations on any file system Spark supports: local, HDFS or an object store."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other}/".startswith(f"{str(self).rstrip('/')}/")

    def names(self) -> Iterator[str]:
        """Yield the folder's entry names, skipping those that Spark treats as hidden."""
        if self.exists():
            for entry in self._files.listStatus(self._path):
                name = entry.getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def has_entries(self) -> bool:
        """Return whether this is a visible file or a folder with at least one visible entry."""
        return any(self.names())

    def listing(self) -> DataFrame:
        """Recursively list data files with their ``path``, ``length`` and ``modificationTime``."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(str(self)).drop("content")

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with :meth:`publish_bytes`."""
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_file = Location(
            self._spark, f"{posixpath.dirname(str(self))}/_{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_file._path)) as stream:
            stream.write(content)
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} was written by another process")


class NewFolder(Location):
    """A new, uniquely named folder under ``parent``. Only these locations support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class TemporaryFolder(NewFolder):
    """A new folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._files.deleteOnExit(self._path)
