"""Read and write small files, such as log entries, on any Hadoop-compatible file system."""

import posixpath
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SmallFiles:
    """Reads and writes small files in a single folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute_folder(self) -> str:
        """Return the folder's fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._hadoop_path(self.folder)).toString()

    def real_folder(self) -> str:
        """Return the folder's URI with mount points and symlinks resolved. It need not exist yet."""
        path = self._hadoop_path(self.absolute_folder())
        missing_parts = []
        while not (path.isRoot() or self._system.exists(path)):
            path, missing_parts = path.getParent(), [path.getName(), *missing_parts]
        return posixpath.join(self._system.resolvePath(path).toString(), *missing_parts)

    def exists(self, name: str) -> bool:
        """Return whether `name` exists in the folder."""
        return self._system.exists(self._path(name))

    def names(self) -> list[str]:
        """List the names of the folder's entries. The list is empty if the folder does not exist."""
        return [
            entry.getPath().getName()
            for entry in self._system.globStatus(self._path("*"))
        ]

    def read(self, name: str) -> str:
        """Read an entire file as text."""
        with closing(self._system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a new file atomically, so that readers never see a partial write."""
        temp_path = self._path(f"_{uuid.uuid4().hex}")
        target_path = self._path(name)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.folder}/{name} was written by another run")

    def _path(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.folder}/{name}")
