"""Folder operations on HDFS, object stores or local disk through the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._make_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def touch(self, name: str) -> None:
        self._files.create(self._child(name), False).close()

    def remove(self, name: str) -> None:
        self._files.delete(self._child(name), True)

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is removed when the application exits."""
        if self.contains(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._make_path(self._location, name)
