"""Versioned output folders that prevent interrupted writes from corrupting committed data."""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import SparkSession

from leafmill.runtime.hadoop import HadoopPath

FULL = "full"
CHANGES = "changes"
_COMMIT_MARKER = "_COMMITTED"


class Versions:
    """Manages the version folders ``<path>/<number>.<kind>``, each visible only once committed.

    A ``FULL`` version is a snapshot; a ``CHANGES`` version is a delta on earlier ones. Concurrent
    writers are not supported. Old versions are never deleted here, as queries may still read them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def new(self, kind: str = FULL) -> Iterator[str]:
        """Yield the folder for the next version and commit it if the block succeeds."""
        version_numbers = [version_number(folder) for folder in self._folders()]
        folder = f"{self.path}/{max(version_numbers, default=0) + 1:08d}.{kind}"
        yield folder
        HadoopPath(self.spark, f"{folder}/{_COMMIT_MARKER}").touch()

    def current(self) -> list[str]:
        """Return the latest committed snapshot and later change sets, or an empty list if none."""
        committed = []
        for folder in reversed(self._folders()):
            if HadoopPath(self.spark, f"{folder}/{_COMMIT_MARKER}").exists():
                committed.insert(0, folder)
                if folder.endswith(FULL):
                    return committed
        return []

    def latest(self) -> str:
        """Return the folder of the latest committed snapshot."""
        current_folders = self.current()
        if not current_folders:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return current_folders[0]

    def superseded(self) -> list[str]:
        """Return the folders older than the latest snapshot, for a retention policy to expire."""
        latest_snapshot = self.latest()
        return [folder for folder in self._folders() if folder < latest_snapshot]

    def _folders(self) -> list[str]:
        return HadoopPath(self.spark, f"{self.path}/[0-9]*.*").matches()


def version_number(folder: str) -> int:
    """Parse the version number from a folder name."""
    return int(basename(folder).partition(".")[0])
