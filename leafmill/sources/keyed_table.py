"""Upserts and deletes by key on plain Parquet, which does not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, lit
from pyspark.sql.types import StructType

from leafmill.operators.ranking import first_per_group
from leafmill.runtime.hadoop import HadoopPath
from leafmill.sources.datasets import empty_dataframe
from leafmill.sources.versions import CHANGES, Versions, version_number

_COMPACTION_CHECK_INTERVAL = 8
_MAX_CHANGE_SETS = 256
_MAX_CHANGED_FRACTION = 0.25


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus change sets.

    Each merge atomically writes a change set, which ``read`` applies. The table is compacted only
    when the change sets become too numerous or too large relative to it. Keys must not be null.
    """

    def __init__(
        self,
        versions: Versions,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.partition_by = list(partition_by)
        self.versions = versions
        self.spark = versions.spark
        self.schema = schema
        self.key = list(key)

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        folders = self.versions.current()
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        snapshot_df = self.spark.read.schema(self.schema).parquet(folders[0])
        if len(folders) == 1:
            return snapshot_df
        changes_df = self.spark.read.schema(
            f"{self.schema}, version int, deleted boolean"
        ).parquet(*folders[1:])
        latest_df = first_per_group(
            changes_df, self.key, [desc("version"), asc("deleted")]
        )
        return (
            snapshot_df.join(changes_df.select(self.key), self.key, "left_anti")
            .unionByName(latest_df.filter(~col("deleted")).drop("version", "deleted"))
            .select(snapshot_df.columns)
        )

    def matching(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the stored rows that match ``df`` on the ``on`` columns (default: the key)."""
        join_keys = list(on or self.key)
        return self.read().join(df.select(join_keys).distinct(), join_keys, "left_semi")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        with self.versions.new() as folder:
            self._conform(df).write.partitionBy(self.partition_by).parquet(folder)

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Delete the keys in ``deletes``, then apply ``upserts``, which must have unique keys."""
        if not self.versions.current():
            self.overwrite(upserts)
            return
        changes_df = self._conform(upserts).withColumn("deleted", lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(*self.key, lit(True).alias("deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        with self.versions.new(CHANGES) as folder:
            changes_df.withColumn("version", lit(version_number(folder))).write.parquet(
                folder
            )
        if self._needs_compaction():
            self.compact()

    def compact(self) -> None:
        """Compact the change sets into a new snapshot so that reads are a plain scan again."""
        self.overwrite(self.read())

    def _conform(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return df.select([col(field.name).cast(field.dataType) for field in fields])

    def _needs_compaction(self) -> bool:
        snapshot, *change_sets = self.versions.current()
        if len(change_sets) >= _MAX_CHANGE_SETS:
            return True
        if len(change_sets) % _COMPACTION_CHECK_INTERVAL:
            return False
        changed_bytes = sum(
            HadoopPath(self.spark, folder).size() for folder in change_sets
        )
        return (
            changed_bytes
            > _MAX_CHANGED_FRACTION * HadoopPath(self.spark, snapshot).size()
        )
