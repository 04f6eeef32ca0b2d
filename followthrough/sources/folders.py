"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        folder_path = self._hadoop_path(str(path))
        self._files = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(folder_path).toString().rstrip("/")

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.has(""):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry())
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._entry(f"_unfinished-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named subfolder, deleted when its `with` block ends or otherwise on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(
            spark, f"{parent.rstrip('/')}/followthrough-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._entry())
        self._files.deleteOnExit(self._entry())

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self._files.delete(self._entry(), True)
        self._files.cancelDeleteOnExit(self._entry())
