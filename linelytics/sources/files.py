"""Metadata file I/O and directory listings on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. Method paths are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def stream_path(self, name: str) -> str:
        """Return a path for a file stream source, which rejects a single file but accepts a glob matching it."""
        return (
            f"{self.path}/{{{name}}}"
            if self._system.isFile(self._at(name))
            else f"{self.path}/{name}"
        )

    def names(self, name: str) -> list[str]:
        """List the non-hidden entries of a subdirectory, sorted by name."""
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a new file by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
