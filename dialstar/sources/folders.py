"""Small-file I/O on any Hadoop-compatible file system."""

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._path))
        return sorted(paths[index].getName() for index in range(len(paths)))

    def read_text(self, name: str) -> str:
        """Return the contents of a file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self._publish(temp_path, target_path)
        finally:
            self._files.delete(temp_path, False)

    def _publish(self, temp_path, target_path) -> None:
        """Atomically publish a temporary file at the target path, failing if the target exists.

        An HDFS rename has these semantics. A local rename would overwrite, so use a hard link.
        """
        if self._files.getUri().getScheme() == "file":
            os.link(
                *(
                    self._files.pathToFile(path).getPath()
                    for path in (temp_path, target_path)
                )
            )
        elif self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._hadoop.fs.Path(self._path, name)


class TemporaryFolder(Folder):
    """A new folder under ``parent`` that is deleted on application exit, if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
