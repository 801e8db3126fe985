"""Manage a catalog schema and the storage for its tables, models and streaming checkpoints."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from leafmill.runtime.hadoop import HadoopPath
from leafmill.runtime.scratch import create_scratch_folder
from leafmill.runtime.session import run_concurrently
from leafmill.sources.datasets import MAX_FILE_AGE, empty_dataframe
from leafmill.sources.keyed_table import KeyedTable
from leafmill.sources.versions import Versions

ROOT_SETTING = "spark.leafmill.warehouse"
SCHEMA_SETTING = "spark.leafmill.schema"


class Warehouse:
    """Manages external tables ``<schema>.<name>``, stored under ``<root>/<name>``.

    The schema is created if it does not exist. An overwrite writes a new folder and then updates
    the table location, so the old data stays readable until the write completes. Storage is the
    source of truth: missing or stale catalog entries are restored from it.
    """

    def __init__(
        self, spark: SparkSession, schema: str, root: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.schema = schema
        self.root = HadoopPath(spark, root).qualified()
        self.file_format = file_format
        self._published: dict[str, str] = {}
        self._attached: dict[str, DataFrame] = {}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_sql_string_literal(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse whose data is deleted on application exit."""
        return cls(spark, f"scratch_{uuid.uuid4().hex}", create_scratch_folder(spark))

    @classmethod
    def default(cls, spark: SparkSession) -> "Warehouse":
        """Return the warehouse configured for the session, or a new scratch one if none is set."""
        root = spark.conf.get(ROOT_SETTING, None)
        schema = spark.conf.get(SCHEMA_SETTING, "leafmill")
        return cls(spark, schema, root) if root else cls.scratch(spark)

    def versions(self, name: str) -> Versions:
        """Return the version manager for a table or model."""
        return Versions(self.spark, f"{self.root}/{name}")

    def keyed_table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        """Return a table that supports merges. It is not registered in the SQL catalog."""
        return KeyedTable(self.versions(f"keyed/{name}"), schema, key)

    def checkpoint_location(self, name: str) -> str:
        """Return the checkpoint location of the streaming query that writes to a table."""
        return f"{self.root}/_checkpoints/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions(name).current())

    def attach(self, **tables: DataFrame) -> None:
        """Make tables stored elsewhere available through ``read`` without copying them."""
        self._attached.update(tables)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally selecting only the given columns."""
        if name in self._attached:
            return self._attached[name].select(*columns or "*")
        folder = self.versions(name).latest()
        if self._published.get(name) != folder:
            self._publish(
                name, folder, self.spark.read.load(folder, self.file_format).schema
            )
        self.spark.catalog.refreshTable(self._table(name))
        df = self.spark.table(self._table(name))
        return df.select(*columns) if columns else df

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the updated table.

        New columns are added. Existing columns keep their type and are null if missing from ``df``.
        """
        if self.exists(name):
            df = _align_to_stored_schema(df, self.read(name).schema)
        with self.versions(name).new() as folder:
            df.write.format(self.file_format).save(folder)
        self._publish(name, folder, df.schema)
        return self.spark.table(self._table(name))

    def overwrite_all(self, **tables: DataFrame) -> None:
        """Overwrite independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.overwrite, *table) for table in tables.items())
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the updated table.

        Tasks commit independently, so the output of completed tasks survives a job failure.
        """
        if not self.exists(name):
            self.overwrite(name, empty_dataframe(self.spark, df.schema))
        (
            df.write.format(self.file_format)
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            .save(self.versions(name).latest(), mode="append")
        )
        return self.read(name)

    def stream_writer(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once file sink writer, which must be the table's only writer."""
        if not self.exists(name):
            self.overwrite(name, empty_dataframe(self.spark, stream_df.schema))
        elif not self._has_sink_log(name) and not self.read(name).isEmpty():
            raise ValueError(
                f"a stream would hide the rows that a batch job stored in {name}"
            )
        folder = self.versions(name).latest()
        if self._published.get(name) != folder:
            self._publish(name, folder, stream_df.schema)
        return stream_df.writeStream.format(self.file_format).options(
            path=folder, checkpointLocation=self.checkpoint_location(name)
        )

    def read_stream(self, name: str) -> DataFrame:
        """Read a table written by a streaming query as a streaming source."""
        return (
            self.spark.readStream.schema(self.read(name).schema)
            .option("maxFileAge", MAX_FILE_AGE)
            .load(self.versions(name).latest(), self.file_format)
        )

    def _table(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def _has_sink_log(self, name: str) -> bool:
        return HadoopPath(
            self.spark, f"{self.versions(name).latest()}/_spark_metadata"
        ).exists()

    def _publish(self, name: str, folder: str, schema: StructType) -> None:
        table = self._table(name)
        if self.spark.catalog.tableExists(table):
            existing_columns = self.spark.table(table).columns
            added_schema = StructType(
                [f for f in schema if f.name not in existing_columns]
            ).toNullable()
            if added_schema.fields:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({added_schema.toDDL()})"
                )
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_sql_string_literal(folder)}"
            )
        else:
            self.spark.catalog.createTable(table, folder, self.file_format, schema)
        self._published[name] = folder


def _align_to_stored_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    aligned_columns = [
        (col(field.name) if field.name in df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in stored_schema
    ]
    return df.select(
        *aligned_columns, *(c for c in df.columns if c not in stored_schema.names)
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
