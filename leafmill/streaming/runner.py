"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from leafmill.runtime.session import is_single_node
from leafmill.sources.keyed_table import KeyedTable
from leafmill.sources.warehouse import Warehouse

# These jobs accept arbitrarily late data, so their state is unbounded and must be stored on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply streaming settings to the session and restore the previous values on exit."""
    num_cores = spark.sparkContext.defaultParallelism
    # Cap file listing parallelism; otherwise Spark launches one task per new file.
    defaults = {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
    }
    with ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                stack.callback(spark.conf.unset, key)
                spark.conf.set(key, value)
        # Each shuffle partition has its own state store; a single node needs at most one per core.
        if (
            is_single_node(spark)
            and int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)) > num_cores
        ):
            stack.callback(
                spark.conf.set,
                _SHUFFLE_PARTITIONS_SETTING,
                spark.conf.get(_SHUFFLE_PARTITIONS_SETTING),
            )
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, num_cores)
        yield


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until each has processed all available data."""
    with _stream_settings(spark), ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def append_to_tables(warehouse: Warehouse, **streams: DataFrame) -> None:
    """Append each stream's new rows exactly once to the table named by its keyword."""
    run_available_now(
        warehouse.spark, *(warehouse.stream_writer(*item) for item in streams.items())
    )


def for_each_batch(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Pass each micro-batch of new or updated rows to ``process_batch``.

    The callback must be idempotent because a batch can be replayed.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint_location(checkpoint_name))
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
    )
    run_available_now(warehouse.spark, writer)


def upsert_streaming_aggregate(
    warehouse: Warehouse, table_name: str, agg_df: DataFrame, key_columns: list[str]
) -> KeyedTable:
    """Upsert a streaming aggregate into a keyed table, writing only the rows each batch changed."""
    table = warehouse.keyed_table(
        table_name, agg_df.schema.toNullable().toDDL(), key_columns
    )
    for_each_batch(warehouse, table_name, agg_df, table.merge)
    return table
