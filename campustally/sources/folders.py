"""File operations on any file system that the cluster's Hadoop configuration can reach."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme and host."""
        return self._file_system.makeQualified(self._path).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the names of the folder's entries, in arbitrary order."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def data_files(self) -> dict[str, int]:
        """Return the size of each file Spark would read, keyed by path suffix after ``address``."""
        sizes, prefix_length = {}, len(self.address)
        entries = self._file_system.listFiles(self._path, True)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().toString()[prefix_length:]
            if (
                "/." not in name
                and "/_" not in name
                and not name.endswith("._COPYING_")
            ):
                sizes[name] = entry.getLen()
        return sizes

    def pattern(self, data_file: str) -> str:
        """Return a glob-escaped path that matches only the given entry of ``data_files``."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.address + data_file)

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. The target must not already exist."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target = self._child(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise FileExistsError(target.toString())

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)


class ManagedFolder(Folder):
    """A uniquely named folder owned by this run. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must already exist."""
        self._file_system.deleteOnExit(self._path)
