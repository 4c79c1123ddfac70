"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Make the file appear whole, by a rename. Return False if it already exists."""
        temp_file = HadoopPath(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._fs.rename(temp_file._path, self._path)

    def move_to(self, target: str) -> None:
        if not self._fs.rename(self._path, HadoopPath(self._spark, target)._path):
            raise OSError(f"Could not move {self._path} to {target}")

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)


class TempDirectory(HadoopPath):
    """A uniquely named temporary directory. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/carebill-{label}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
