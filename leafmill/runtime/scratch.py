"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from leafmill.runtime.hadoop import HadoopPath
from leafmill.runtime.session import is_single_node

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SETTING_LOCK = threading.Lock()
_PREVIOUS_SETTINGS: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_FOLDER_BY_DATAFRAME: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_node(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leafmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = HadoopPath(
        spark, f"{_get_checkpoint_dir(spark)}/leafmill-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return folder.qualified()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint. It also enables column pruning on later reads
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _FOLDER_BY_DATAFRAME[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialize``. Others are ignored."""
    for df in tables:
        if folder := _FOLDER_BY_DATAFRAME.pop(df, None):
            HadoopPath(df.sparkSession, folder).remove_temporary_folder()


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete a query's shuffle files as soon as the query ends.

    Contexts may overlap across threads. The last one to exit restores the original setting.
    """
    with _SETTING_LOCK:
        previous_values = _PREVIOUS_SETTINGS.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _SETTING_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_values.pop())
