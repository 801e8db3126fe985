"""Minimal directory operations for tables on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved with the session's Hadoop configuration. Use on the driver only."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the absolute path with its scheme, in the format Spark's file sources use."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path)

    def matches(self) -> list[str]:
        """Return the sorted paths that match this glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty file and any missing parent directories. Fails if the file exists."""
        self._fs.create(self._path, False).close()

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Fails if the path exists."""
        if self.exists():
            raise FileExistsError(self.qualified())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._fs.makeQualified(self._path))

    def remove_temporary_folder(self) -> None:
        """Delete a directory from ``make_temporary_folder`` before exit. No-op for other paths."""
        if self._fs.cancelDeleteOnExit(self._fs.makeQualified(self._path)):
            self._fs.delete(self._path, True)
